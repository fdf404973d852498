"""Persistent confirmation state per shop and item, derived from the sender's logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from shipmatch.operators.calls import (
    PROCESS_KEY,
    SUCCESS,
    is_final_status,
    get_final_statuses,
    parse_lookups,
    parsed_requests,
)
from shipmatch.operators.joins import lookup, build_key_filter
from shipmatch.operators.matching import ITEM_KEY, ITEM_ID
from shipmatch.plans.inputs import Inputs
from shipmatch.scratch import materialize
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.workers import run_concurrently

LEDGER_SCHEMA = """
    shop_key string, order_orderitemid string, attempts bigint, accepted bigint, first_sent_at timestamp_ntz,
    last_sent_at timestamp_ntz, state string"""
ATTEMPTS_SCHEMA = """
    shop_key string, order_orderitemid string, request_id bigint, sent_at timestamp_ntz, process_status_id string"""
FINAL_STATUSES_SCHEMA = "shop_key string, process_status_id string, lookup_id bigint, asked_at timestamp_ntz, status string"


def compute_item_states(attempts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute one ledger row per item. ``attempts`` must contain each of the item's requests exactly once."""
    is_accepted = col("process_status_id").isNotNull()
    state = (
        when(bool_or(col("status") == SUCCESS), "confirmed")
        .when(bool_or(is_accepted & col("status").isNull()), "pending")
        .when(bool_or(is_accepted), "failed")
        .otherwise("refused")
    )
    return (
        lookup(attempts, get_final_statuses(lookups), PROCESS_KEY)
        .groupBy(*ITEM_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(is_accepted).alias("accepted"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            state.alias("state"),
        )
    )


class ItemLedger:
    """Stores attempts and final statuses, and recomputes state only for the items affected by a load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.states = KeyedTable(spark, f"{path}/states", LEDGER_SCHEMA, ITEM_KEY)
        self.attempts = RunTable(spark, f"{path}/attempts", ATTEMPTS_SCHEMA)
        self.final_statuses = RunTable(
            spark, f"{path}/final_statuses", FINAL_STATUSES_SCHEMA
        )

    def load(self, request_log: DataFrame, status_log: DataFrame) -> None:
        """Ingest any subset of the two logs. A status lookup may arrive before its request."""
        run_id = self.states.changes.next_run_id()
        run_concurrently(
            self.spark,
            lambda: self.attempts.write(
                parsed_requests(request_log.dropna(subset=ITEM_ID)), run_id
            ),
            lambda: self.final_statuses.write(
                parse_lookups(status_log).filter(is_final_status()), run_id
            ),
        )
        resolved_attempts = build_key_filter(
            self.final_statuses.read([run_id]), PROCESS_KEY
        )(self.attempts.read_other_runs(run_id))
        affected_attempts = self.attempts.read([run_id]).unionByName(resolved_attempts)
        attempts = materialize(
            build_key_filter(affected_attempts, ITEM_KEY)(
                self.attempts.read().drop("run_id")
            ).distinct()
        )
        self.states.upsert(
            compute_item_states(
                attempts,
                build_key_filter(attempts, PROCESS_KEY)(self.final_statuses.read()),
            ),
            run_id,
        )

    def read(self) -> DataFrame:
        return self.states.read()


def update_item_ledger(inputs: Inputs, path: str) -> DataFrame:
    """Load the request and status logs into the ledger at ``path`` and return it."""
    ledger = ItemLedger(inputs.spark, path)
    ledger.load(inputs.table("submit_responses"), inputs.table("status_responses"))
    return ledger.read()
