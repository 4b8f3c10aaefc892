"""Write results and metrics that a sink reports for each load."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from eventweir.schema import build_schema

WRITER_METRICS_SCHEMA = build_schema(
    writer_no=IntegerType(), writer_rows=LongType(), writer_seconds=DoubleType()
)


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. ``replayed`` means the load was skipped as already committed.

    If rows were written, ``writers`` returns one ``WRITER_METRICS_SCHEMA`` row per task. Duration
    is measured from the task's first row, so it excludes time spent waiting for a core.
    """

    replayed: bool = False
    writers: Callable[[], DataFrame] | None = None
    transaction_seconds: float | None = None


def executor_time_millis() -> Column:
    """Return the executor's wall-clock time in milliseconds, evaluated as each row is processed."""
    return F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "long"
    )
