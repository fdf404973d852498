"""Streaming shipment confirmation for incoming export files."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from shipmatch.functions.payloads import REPORT_PREFIX
from shipmatch.plans.confirmation.run import ArrivalRun
from shipmatch.plans.confirmation.sender import Sender
from shipmatch.plans.confirmation.workspace import Workspace
from shipmatch.plans.inputs import Inputs
from shipmatch.sources.import_folder import ImportFolder
from shipmatch.sources.marketplace import Marketplace
from shipmatch.streaming.arrivals import consume_arrivals


def confirm_arrivals(
    read_inputs: Callable[[], Inputs],
    folder: ImportFolder,
    workspace: Workspace,
    marketplace: Marketplace | None = None,
    get_run_time: Callable[[], datetime] = datetime.now,
    report_prefix: str = REPORT_PREFIX,
) -> None:
    """Queue each item's confirmation from the first incoming file that confirms it, then clean up the files.

    If ``marketplace`` is given, each batch also sends its queued confirmations, polls their statuses and writes its
    audit reports before the cleanup. Each batch reloads the orders and uses its batch ID as the run ID, so the
    workspace must not be shared with other runs.
    """

    def confirm_batch(listing: DataFrame, batch_id: int) -> None:
        run = ArrivalRun(
            read_inputs(),
            folder,
            workspace,
            batch_id,
            listing=listing,
            report_prefix=report_prefix,
        )
        if marketplace:
            run.confirm_and_audit(
                Sender(run.inputs, marketplace, workspace.sender_path), get_run_time()
            )
        else:
            run.confirm()

    consume_arrivals(folder, workspace.folder.path, confirm_batch)
