"""Confirm marketplace shipments from carrier exports, and report on them."""

import argparse
import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shipmatch.catalog import reports
from shipmatch.functions.payloads import REPORT_PREFIX
from shipmatch.plans.confirmation.run import ConfirmationRun, ReplayRun
from shipmatch.plans.confirmation.sender import (
    REQUESTS_PER_LANE,
    RecordedAnswers,
    Sender,
)
from shipmatch.plans.confirmation.workspace import Workspace
from shipmatch.plans.inputs import Inputs
from shipmatch.plans.registers.audit_history import AuditHistory
from shipmatch.plans.registers.call_archive import CallArchive
from shipmatch.plans.registers.headers import update_header_snapshot
from shipmatch.plans.registers.ledger import update_item_ledger
from shipmatch.plans.registers.parcels import update_parcel_register
from shipmatch.session import build_session
from shipmatch.sources.database import OrderDatabase
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.marketplace import Marketplace
from shipmatch.streaming.arrivals import ExportIntake
from shipmatch.streaming.confirmations import confirm_arrivals
from shipmatch.streaming.jobs import STREAM_JOBS

TABLE_UPDATERS = {
    "parcels": update_parcel_register,
    "headers": update_header_snapshot,
    "ledger": update_item_ledger,
}
TYPE_PARSERS = {
    int: int,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data", required=True, help="folder with the input tables, as <name>.parquet"
    )

    folders = argparse.ArgumentParser(add_help=False)
    folders.add_argument(
        "--import-folder",
        required=True,
        help="folder in which the carrier's exports land",
    )
    folders.add_argument(
        "--workspace",
        required=True,
        help="folder for the outbox, reports, logs and retired files",
    )

    site = argparse.ArgumentParser(add_help=False, parents=[data, folders])
    site.add_argument(
        "--database",
        type=_database,
        help="JSON file with the fields of the OrderDatabase to read",
    )

    numbered = argparse.ArgumentParser(add_help=False, parents=[site])
    numbered.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a new id, or that of a stopped run to finish it",
    )
    numbered.add_argument(
        "--strict",
        action="store_true",
        help="stop at faulty input instead of setting it aside",
    )
    numbered.add_argument(
        "--replay",
        action="store_true",
        help="match earlier runs' unmatched parcels, not new files",
    )

    reporting = argparse.ArgumentParser(add_help=False)
    reporting.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="for report names",
    )
    reporting.add_argument(
        "--report-prefix", default=REPORT_PREFIX, help="what report names begin with"
    )
    marketplace = {
        "nargs": 2,
        "metavar": ("API_URL", "TOKEN_URL"),
        "help": "send the requests there",
    }

    sending = argparse.ArgumentParser(add_help=False, parents=[numbered, reporting])
    sending.add_argument(
        "--requests-per-lane",
        type=int,
        default=REQUESTS_PER_LANE,
        help="fewer give more connections",
    )
    answers = sending.add_mutually_exclusive_group(required=True)
    answers.add_argument("--marketplace", **marketplace)
    answers.add_argument(
        "--recorded",
        action="store_true",
        help="send nothing and take the answers from the logs",
    )

    parser = argparse.ArgumentParser(prog="shipmatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(_run, sending)
    add(_resume, sending)
    add(_queue, numbered)
    add(_watch, site, reporting).add_argument("--marketplace", **marketplace)
    add(_intake, folders)
    compact = add(_compact)
    compact.add_argument(
        "--logs",
        required=True,
        help="folder with a subfolder of JSON files for each of the two logs",
    )
    compact.add_argument("--store", required=True, help="folder of the archive")
    history = add(_history)
    history.add_argument(
        "--reports", required=True, help="folder below which the audit reports lie"
    )
    history.add_argument(
        "--report-prefix", default=REPORT_PREFIX, help="what their names begin with"
    )
    history.add_argument("--store", required=True, help="folder of the table")
    stream = add(_stream, data)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder in which the streamed tables' files arrive",
    )
    stream.add_argument(
        "--store", required=True, help="folder for the job's table and progress"
    )
    update = add(_update, data)
    update.add_argument("name", choices=TABLE_UPDATERS)
    update.add_argument("--store", required=True, help="folder of the table")
    add(_list)
    report = add(_report, data)
    report.add_argument("name", choices=reports(), metavar="NAME")
    report.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    report.add_argument(
        "--output",
        help="folder for the files or tables that the report keeps, if it keeps any",
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the report",
    )
    return parser


def _database(path: str) -> OrderDatabase:
    return OrderDatabase(**json.loads(Path(path).read_text()))


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_inputs(options: argparse.Namespace) -> Inputs:
    spark = _session()
    orders = options.database.tables(spark) if options.database else {}
    return Inputs(spark, options.data, **orders)


def _build_import_folder_and_workspace(
    options: argparse.Namespace,
) -> tuple[ImportFolder, Workspace]:
    return ImportFolder(_session(), options.import_folder), Workspace(
        _session(), options.workspace
    )


def _build_confirmation_run(options: argparse.Namespace) -> ConfirmationRun:
    run_type = ReplayRun if options.replay else ConfirmationRun
    prefix = getattr(options, "report_prefix", REPORT_PREFIX)
    return run_type(
        _build_inputs(options),
        *_build_import_folder_and_workspace(options),
        options.run_id,
        options.strict,
        report_prefix=prefix,
    )


def _build_sender(
    run: ConfirmationRun, options: argparse.Namespace
) -> Sender | RecordedAnswers:
    if options.recorded:
        return RecordedAnswers(run.inputs)
    return Sender(
        run.inputs,
        Marketplace(*options.marketplace),
        run.workspace.sender_path,
        options.requests_per_lane,
    )


def _run(options: argparse.Namespace) -> None:
    """match the exports, send the confirmations, write the audit reports and retire the files"""
    run = _build_confirmation_run(options)
    print(
        f"{run.confirm_and_audit(_build_sender(run, options), options.run_time).count()} answers reported"
    )


def _resume(options: argparse.Namespace) -> None:
    """send again what earlier runs did not get accepted"""
    run = _build_confirmation_run(options)
    print(
        f"{run.resume_and_audit(_build_sender(run, options), options.run_time).count()} answers reported"
    )


def _queue(options: argparse.Namespace) -> None:
    """match the exports, fill the outbox and retire the files, without sending"""
    print(f"{_build_confirmation_run(options).confirm().count()} requests queued")


def _watch(options: argparse.Namespace) -> None:
    """like run, or without a marketplace like queue, as a stream that numbers its runs and stops once caught up"""
    marketplace = Marketplace(*options.marketplace) if options.marketplace else None
    read_inputs = lambda: _build_inputs(options)
    run_time = lambda: options.run_time
    confirm_arrivals(
        read_inputs,
        *_build_import_folder_and_workspace(options),
        marketplace,
        run_time,
        options.report_prefix,
    )


def _intake(options: argparse.Namespace) -> None:
    """store the records of the exports that have arrived and free their names, without matching"""
    ExportIntake(*_build_import_folder_and_workspace(options)).catch_up()


def _compact(options: argparse.Namespace) -> None:
    """fold landed log files into an archive by day"""
    CallArchive(_session(), options.store).fold(options.logs)


def _history(options: argparse.Namespace) -> None:
    """load new audit reports into one table"""
    AuditHistory(_session(), options.store).load(options.reports, options.report_prefix)


def _stream(options: argparse.Namespace) -> None:
    """run a stream over arriving tables until it has caught up"""
    STREAM_JOBS[options.name].catch_up(
        Inputs(_session(), options.data), options.landing, options.store
    )


def _update(options: argparse.Namespace) -> None:
    """load the input tables into a lasting table"""
    TABLE_UPDATERS[options.name](Inputs(_session(), options.data), options.store)


def _list(_: argparse.Namespace) -> None:
    """name the reports"""
    print(
        "\n".join(
            f"{name}: {report.__doc__.splitlines()[0]}"
            for name, report in reports().items()
        )
    )


def _report(options: argparse.Namespace) -> None:
    """run one report"""
    report = reports()[options.name]
    given = dict(setting.split("=", 1) for setting in options.set)
    if "output" in report.__annotations__ and not given.setdefault(
        "output", options.output
    ):
        raise SystemExit(
            f"{options.name} keeps files or tables: name their folder with --output."
        )
    arguments = {
        name: TYPE_PARSERS.get(report.__annotations__.get(name), str)(text)
        for name, text in given.items()
    }
    result = report(_session(), options.data, **arguments)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)
