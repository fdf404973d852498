"""Orchestration of a single confirmation job run across all shops."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shipmatch.functions.payloads import REPORT_PREFIX
from shipmatch.operators.calls import (
    LOOKUP_SORT_COLUMNS,
    PROCESS_KEY,
    REQUEST_SORT_COLUMNS,
    failed_calls,
    parse_lookups,
    parsed_requests,
    get_accepted_processes,
)
from shipmatch.operators.joins import semi_join, anti_join, union_by_name
from shipmatch.operators.matching import (
    ITEM_KEY,
    get_unmatched_items,
    get_unmatched_parcels,
    match,
    match_by_arrival,
)
from shipmatch.operators.orders import unnumbered_items
from shipmatch.operators.selection import first_per_key
from shipmatch.plans.confirmation.audit import build_audit_rows
from shipmatch.plans.confirmation.intake import ingest_exports, retire
from shipmatch.plans.confirmation.outbox import MATCH_COLUMNS, get_unaccepted_matches
from shipmatch.plans.confirmation.sender import SUBMIT_CALL, RecordedAnswers, Sender
from shipmatch.plans.confirmation.workspace import Workspace
from shipmatch.plans.inputs import Inputs
from shipmatch.plans.matching.orders import (
    validate_order_numbers,
    validate_shop_settings,
)
from shipmatch.scratch import materialize, stored_copy
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.reports import write_reports
from shipmatch.workers import run_concurrently


@dataclass(frozen=True)
class ConfirmationRun:
    """An idempotent run that can be stopped at any point and restarted with the same ``run_id``.

    No item is queued twice. A ``strict`` run fails on invalid settings, files or order ids before writing anything
    to the workspace. If a ``listing`` is given, unlisted exports are left for the next run.
    """

    inputs: Inputs
    folder: ImportFolder
    workspace: Workspace
    run_id: int
    strict: bool = False
    listing: DataFrame | None = None
    report_prefix: str = REPORT_PREFIX

    def confirm(self) -> DataFrame:
        """Queue a request for each newly matched item, archive the files and return the run's requests."""
        requests = self._queue()
        retire(self.folder, self.workspace, self.run_id)
        return requests

    def confirm_and_audit(
        self, sender: Sender | RecordedAnswers, run_time: datetime
    ) -> DataFrame:
        """Queue and send the requests, poll each status once, write the reports and archive the files.

        Returns the report rows.
        """
        report_df = self._send_and_audit(self._queue(), sender, run_time)
        retire(self.folder, self.workspace, self.run_id)
        return report_df

    def resume_and_audit(
        self, sender: Sender | RecordedAnswers, run_time: datetime
    ) -> DataFrame:
        """Like ``confirm_and_audit``, but for previously queued requests that were never accepted. Reads no exports."""
        outbox = self.workspace.outbox
        if not outbox.requests.has(self.run_id):
            queued = (
                outbox.requests.read()
                .filter(col("resumed_after").isNull())
                .select(*MATCH_COLUMNS)
            )
            unaccepted = materialize(
                get_unaccepted_matches(queued, parsed_requests(sender.log(SUBMIT_CALL)))
            )
            outbox.queue_again(unaccepted, self.run_id)
        return self._send_and_audit(
            outbox.requests.read_run(self.run_id), sender, run_time
        )

    def _send_and_audit(
        self, queued: DataFrame, sender: Sender | RecordedAnswers, run_time: datetime
    ) -> DataFrame:
        """Send, poll and write the reports, using each request's latest response and each process's earliest lookup."""
        workspace, run_id = self.workspace, self.run_id
        attempts = semi_join(sender.deliver(queued, run_id), queued, ITEM_KEY)
        requests = materialize(
            parsed_requests(
                first_per_key(attempts, ITEM_KEY, [*map(desc, REQUEST_SORT_COLUMNS)])
            )
        )

        new_processes = workspace.lookup_list.not_in_other_runs(
            get_accepted_processes(requests), PROCESS_KEY, run_id
        )
        workspace.lookup_list.write(new_processes, run_id)
        to_poll = workspace.lookup_list.read_run(run_id)
        lookups = semi_join(sender.poll(to_poll, run_id), to_poll, PROCESS_KEY)
        responses = materialize(
            first_per_key(lookups, PROCESS_KEY, LOOKUP_SORT_COLUMNS)
        )

        report_df = stored_copy(
            build_audit_rows(
                responses, queued, self.inputs.shops, run_time, self.report_prefix
            ),
            "audit",
        )
        run_concurrently(
            workspace.spark,
            lambda: write_reports(report_df, workspace.reports, run_id),
            lambda: workspace.failed_calls.write(
                failed_calls(requests, parse_lookups(responses)), run_id
            ),
        )
        return report_df

    def _queue(self) -> DataFrame:
        """Queue and return the run's requests. The outbox is committed last, so skip matching if it has this run."""
        outbox = self.workspace.outbox
        if not outbox.requests.has(self.run_id):
            if self.strict:
                validate_shop_settings(self.inputs)
                validate_order_numbers(self.inputs)
            outbox.queue(self._match(), self.run_id)
        return outbox.requests.read_run(self.run_id)

    def _match(self) -> DataFrame:
        """Match all files together, and write the unmatched items and parcels to the workspace."""
        inputs = self.inputs.with_steady_orders()
        workspace = self.workspace
        run_id = self.run_id
        parcels, items = run_concurrently(
            inputs.spark, self._ingest, lambda: materialize(inputs.items)
        )
        matches, *_ = run_concurrently(
            inputs.spark,
            lambda: self._keep(match(items, parcels), parcels, items, inputs),
            lambda: workspace.unnumbered_items.write(
                unnumbered_items(inputs.orders, inputs.lines), run_id
            ),
            lambda: workspace.unshipped_items.write(
                get_unmatched_items(items, parcels), run_id
            ),
        )
        return matches

    def _keep(
        self,
        best_matches: DataFrame,
        parcels: DataFrame,
        items: DataFrame,
        inputs: Inputs,
    ) -> DataFrame:
        """Materialize and return the best matches, also writing the unmatched parcels and invalid shop settings."""
        workspace = self.workspace
        matches, _ = run_concurrently(
            inputs.spark,
            lambda: materialize(best_matches.select(*MATCH_COLUMNS)),
            lambda: workspace.shop_faults.write(inputs.shop_faults, self.run_id),
        )
        workspace.unmatched_parcels.write(
            get_unmatched_parcels(parcels, matches, items, inputs.lines), self.run_id
        )
        return matches

    def _ingest(self) -> DataFrame:
        return ingest_exports(
            self.folder,
            self.workspace,
            self.run_id,
            listing=self.listing,
            strict=self.strict,
        )


class ArrivalRun(ConfirmationRun):
    """An incremental run over a small batch of newly arrived files.

    Each file is matched independently and the earliest arrival takes precedence, so the outbox does not depend on
    how files are split across runs. Only orders referenced by the files are joined; other open items are not reported.
    """

    def _match(self) -> DataFrame:
        parcels = self._ingest()
        inputs = self.inputs.for_orders(parcels)
        items = materialize(inputs.items)
        complete_matches = materialize(match_by_arrival(items, parcels))
        # The best match for any remaining item lacks an item id or tracking number, so the outbox withholds it.
        incomplete_matches = match(
            anti_join(items, complete_matches, ITEM_KEY), parcels
        )
        return self._keep(
            union_by_name(complete_matches, incomplete_matches), parcels, items, inputs
        )


class ReplayRun(ConfirmationRun):
    """A run that reprocesses parcels that matched no open item in earlier runs. It reads no exports."""

    def _match(self) -> DataFrame:
        unmatched = self.workspace.unmatched_parcels.read().withColumn(
            "postcode", col("recipient_zip")
        )
        pending_parcels = unmatched.filter(col("reason") != "superseded")
        return materialize(
            match(self.inputs.items, pending_parcels).select(*MATCH_COLUMNS)
        )
