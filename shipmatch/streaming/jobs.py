"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shipmatch.plans.inputs import Inputs
from shipmatch.streaming.batches import read_stream
from shipmatch.streaming.calls import CallHealth, FirstResponses, ProcessStates
from shipmatch.streaming.parcels import DistinctParcels, OrderParcelPairs, OverdueOrders


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: the job class, its streaming source tables and its static inputs."""

    job_type: type
    tables: tuple[str, ...]
    standing: Callable[[Inputs], tuple] = lambda inputs: ()

    def catch_up(self, inputs: Inputs, landing_dir: str, path: str) -> DataFrame:
        """Process new data in ``landing_dir`` and return the output table, stored with its checkpoint under ``path``."""
        job = self.job_type(inputs.spark, path)
        job.run(
            *(read_stream(inputs.spark, landing_dir, name) for name in self.tables),
            *self.standing(inputs)
        )
        return job.read()


STREAM_JOBS = {
    "parcel_dedup": StreamJob(DistinctParcels, ("parcels",)),
    "order_parcel_join": StreamJob(
        OrderParcelPairs, ("order_headers", "parcels"), lambda inputs: (inputs.lines,)
    ),
    "overdue_orders": StreamJob(
        OverdueOrders, ("order_headers", "parcels"), lambda inputs: (inputs.patterns,)
    ),
    "submit_status_join": StreamJob(
        FirstResponses, ("submit_responses", "status_responses")
    ),
    "process_state": StreamJob(ProcessStates, ("status_responses",)),
    "call_health": StreamJob(CallHealth, ("submit_responses",)),
}
