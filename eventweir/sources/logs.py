"""Read log files and parse their lines into timestamped messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.sources.lines import read_lines

# An entry starts with "TIME - LEVEL - " or "TIME | LEVEL | NAME | ".
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
)
_ENTRY_PREFIX_PATTERN = (
    rf"\A{_TIMESTAMP_PATTERN}(?: - [A-Z]+ - | \| [A-Z]+ \| [a-z_]+ \| )"
)
_TIMESTAMP_LENGTH = len("2025-01-31 23:59:59,999")


def read_job_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the job logs in ``log_dir`` as numbered lines, using the file name as ``run_id``."""
    return read_lines(spark, log_dir).select(
        F.col("file_name").alias("run_id"),
        F.lit("job").alias("component"),
        "line_no",
        "line",
    )


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``log_level`` and ``message`` to each line that starts a log entry.

    All three columns are null for other lines, such as stack traces.
    """
    line = F.col("line")
    timestamp_str = F.concat(
        F.replace(line.substr(1, _TIMESTAMP_LENGTH), F.lit(","), F.lit(".")), F.lit("Z")
    )
    is_entry_start = F.col("logged_at").isNotNull()
    return (
        lines_df.withColumn(
            "logged_at",
            F.when(
                line.rlike(_ENTRY_PREFIX_PATTERN),
                timestamp_str.try_cast("timestamp_ltz"),
            ),
        )
        .withColumn(
            "log_level", F.when(is_entry_start, F.regexp_extract(line, "[A-Z]+", 0))
        )
        .withColumn(
            "message",
            F.when(is_entry_start, F.regexp_replace(line, _ENTRY_PREFIX_PATTERN, "")),
        )
    )
