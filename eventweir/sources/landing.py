"""Stream typed records from a landing directory of CSV, JSON or Parquet event files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.values import is_blank
from eventweir.schema import DELIVERED_EVENT_SCHEMA, EVENT_FIELDS
from eventweir.sources.csv_records import HEADER, parse_csv_fields
from eventweir.sources.files import SPLIT_SCHEMA, source_split_columns, stream_parquet
from eventweir.sources.json_records import parse_json_fields
from eventweir.sources.lines import stream_lines, with_split_positions
from eventweir.sources.tables import with_decimal_prices

FILE_FORMATS = ("csv", "json", "parquet")
# Row types in the stream, stored in the "role" column.
RECORD, DEAD_LETTER, TALLY = range(3)
ARRIVAL_ORDER = (*SPLIT_SCHEMA.names, "place", "role")


@dataclass(frozen=True)
class LandingZone:
    """A directory where producers deliver complete, immutable event files.

    A micro-batch reads at most ``files_per_batch`` files; if unset, a byte limit sized for the
    cluster applies. The first line of a CSV file is always treated as its header. With
    ``strict_header``, an unexpected header fails the stream; otherwise the file is still parsed by
    position.
    """

    folder: str
    file_format: str = "csv"
    files_per_batch: int | None = None
    strict_header: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown format {self.file_format!r}; choose from {FILE_FORMATS}"
            )

    def watch(
        self, spark: SparkSession, dead_letters: bool = False, tallies: bool = False
    ) -> DataFrame:
        """Stream one row per record, with the event schema and the ``ARRIVAL_ORDER`` columns.

        The same scan can emit two more row types. With ``dead_letters``, each malformed line of a
        text file adds a row with its ``problem`` and ``raw_line``. With ``tallies``, each chunk of
        a file adds a statistics row with ``n_records`` and ``size_bytes``.
        """
        df = self._typed(self._placed(spark))
        roles = F.array_compact(
            F.array(
                F.when(F.col("is_record"), RECORD),
                F.when(F.lit(dead_letters) & F.col("problem").isNotNull(), DEAD_LETTER),
                F.when(F.lit(tallies) & F.col("n_records").isNotNull(), TALLY),
            )
        )
        if dead_letters or tallies:
            df = df.withColumn("role", F.explode(roles))
        else:
            # A literal role lets Spark prune expressions that only the other roles need.
            df = df.filter("is_record").withColumn("role", F.lit(RECORD))
        columns_by_role = {
            DEAD_LETTER: ["problem", "raw_line"],
            TALLY: ["n_records", "size_bytes"],
        }
        return df.select(
            *ARRIVAL_ORDER,
            *EVENT_FIELDS,
            *(
                F.when(F.col("role") == role, F.col(name)).alias(name)
                for role, names in columns_by_role.items()
                for name in names
            ),
        )

    def watch_tallies(self, spark: SparkSession) -> DataFrame:
        """Stream only the statistics rows of ``watch``, without parsing any lines."""
        stats_df = self._placed(spark).dropna(subset="n_records")
        return stats_df.select(*SPLIT_SCHEMA.names, "n_records", "size_bytes")

    def _placed(self, spark: SparkSession) -> DataFrame:
        """Stream raw rows with their split position (``place``) and data row flag (``has_text``)."""
        if self.file_format == "parquet":
            df = stream_parquet(
                spark, self.folder, DELIVERED_EVENT_SCHEMA, self.files_per_batch
            )
            df = df.select(
                *source_split_columns(self.folder), "_metadata.file_size", "*"
            )
            has_text = F.lit(True)
        else:
            df = stream_lines(spark, self.folder, self.files_per_batch)
            has_text = ~is_blank("line")

        is_part_start = (F.col("split_start") == 0) & (F.col("place") == 0)
        is_header = (
            is_part_start
            & (F.col("lines_before") == 0)
            & F.lit(self.file_format == "csv")
        )
        is_data_row = F.when(is_header, self._header_check()).otherwise(has_text)
        return with_split_positions(df, has_text).withColumns(
            {
                "has_text": is_data_row,
                "n_records": F.col("n_counted") - (is_header & has_text).cast("long"),
                "size_bytes": F.when(is_part_start, F.col("file_size")),
            }
        )

    def _header_check(self) -> Column:
        """Evaluate to false, as a header is not a record; in strict mode, raise on a mismatch."""
        if not (self.strict_header and self.file_format == "csv"):
            return F.lit(False)
        header_error = F.raise_error(
            F.concat(F.lit("unexpected header in "), "file_name")
        )
        return F.when(F.lower("line") == HEADER, False).otherwise(header_error)

    def _typed(self, df: DataFrame) -> DataFrame:
        has_text = F.col("has_text")
        if self.file_format == "parquet":
            null_string = F.lit(None).cast("string")
            df = with_decimal_prices(df)
            is_record = has_text
            parse_error = null_string
            line = null_string
        elif self.file_format == "json":
            df = parse_json_fields(df)
            is_record = has_text & ~F.col("broken")
            line = F.col("line")
            parse_error = F.when(F.col("broken"), "broken_json")
        else:
            # A malformed CSV line still yields a record, with nulls for unparseable fields.
            df = parse_csv_fields(df)
            is_record = has_text
            line = F.col("line")
            parse_error = F.col("problem")
        return df.withColumns(
            {
                "is_record": is_record,
                "problem": F.when(has_text, parse_error),
                "raw_line": line,
            }
        )
