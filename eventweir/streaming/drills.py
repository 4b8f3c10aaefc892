"""Fault injection for verifying that a job recovers from a sink outage."""

from pyspark.sql import DataFrame

from eventweir.sinks.database import DatabaseTable
from eventweir.sinks.folders import AppendFolder
from eventweir.sinks.keyed_table import KeyedTable


class SinkOutage(ConnectionError):
    """A simulated sink failure."""


class FailingSink:
    """Wraps ``sink`` and fails every load.

    With ``after_writing``, the write succeeds and only its acknowledgement is lost. This is the
    harder case, since the job will retry a load that has already been written.
    """

    def __init__(
        self,
        sink: KeyedTable | DatabaseTable | AppendFolder,
        after_writing: bool = False,
    ) -> None:
        self._sink = sink
        self._after_writing = after_writing
        self.has_failed = False

    def create_if_absent(self) -> None:
        """Delegate to the wrapped sink so that job startup succeeds."""
        self._sink.create_if_absent()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Raise ``SinkOutage``, writing ``df`` first if ``after_writing`` is set."""
        if self._after_writing:
            is_folder = isinstance(self._sink, AppendFolder)
            (self._sink.append if is_folder else self._sink.upsert)(df, load_id)
        self.has_failed = True
        raise SinkOutage(f"the sink is unreachable for load {load_id}")

    upsert = append
