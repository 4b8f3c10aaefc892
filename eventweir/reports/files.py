"""Audits of landing files, read as DataFrames of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import percent
from eventweir.functions.values import ascii_lower
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import (
    RunningAggregate,
    line_block,
    with_running_aggregates,
)
from eventweir.operators.validation import (
    BUSINESS_RULES,
    REJECTED_BY_CONSTRAINT,
    REJECTED_BY_VALIDATION,
    Rule,
    is_accepted,
    with_rejection_reasons,
)
from eventweir.schema import EVENT_FIELDS
from eventweir.scratch import materialize
from eventweir.sources.csv_records import HEADER, is_data_line, parse_csv
from eventweir.sources.json_records import explode_json_fields
from eventweir.sources.lines import get_file_key_columns

_DIGEST_COLUMNS = ("digest_0", "digest_1", "digest_2")


def header_verdicts(lines: DataFrame) -> DataFrame:
    """Validate each CSV file's header against the schema and count its records.

    Columns are mapped by position and line 1 is always skipped, so a ``reordered`` or ``changed``
    header loads values into the wrong columns, and a ``missing`` header drops a record.
    """
    classified = lines.select(
        *get_file_key_columns(lines),
        F.when(F.col("line_no") == 1, _classify_header(F.col("line"))).alias("verdict"),
        is_data_line().alias("is_record"),
    )
    return classified.groupBy(*get_file_key_columns(lines)).agg(
        F.coalesce(F.max("verdict"), F.lit("missing")).alias("verdict"),
        F.count_if("is_record").alias("n_records"),
    )


def _classify_header(header: Column) -> Column:
    actual = F.split(ascii_lower(F.translate(header, '\ufeff "', "")), ",")
    expected = F.lit(list(EVENT_FIELDS))
    return (
        F.when(header == HEADER, "ok")
        .when(actual == expected, "cosmetic")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .when(F.arrays_overlap(actual, expected), "changed")
        .otherwise("missing")
    )


def record_quality(
    lines: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Count malformed, invalid and constraint-violating records for each CSV file with records.

    Records are not deduplicated, so files are assessed independently and faulty producers stand out.
    """
    records = with_rejection_reasons(parse_csv(lines), rules)
    rejected_by = F.col("rejected_by")
    return records.groupBy(*get_file_key_columns(lines)).agg(
        F.count("*").alias("n_records"),
        F.count("problem").alias("n_malformed"),
        F.count_if(rejected_by == REJECTED_BY_VALIDATION).alias("n_invalid"),
        F.count_if(rejected_by == REJECTED_BY_CONSTRAINT).alias("n_refused"),
        percent(F.count_if(is_accepted()), F.count("*")).alias("accepted_pct"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Return the CSV files that duplicate an earlier file's records, along with the original file.

    Each record is hashed with its position in the file, and the hashes are XORed into a 192-bit
    fingerprint. This captures both content and order without collecting a file's lines.
    """
    file_key = get_file_key_columns(lines)
    hashed = lines.filter(is_data_line()).select(
        *file_key,
        "line_no",
        *(F.xxhash64(F.lit(name), "line").alias(name) for name in _DIGEST_COLUMNS),
    )
    ranked = with_running_aggregates(
        hashed,
        file_key,
        ["line_no"],
        {"rank": RunningAggregate(F.sum, F.lit(1))},
        line_block(),
    )
    fingerprints = ranked.groupBy(*file_key).agg(
        F.count("*").alias("n_records"),
        *(F.bit_xor(F.xxhash64(name, "rank")).alias(name) for name in _DIGEST_COLUMNS),
    )
    files = materialize(fingerprints, "fingerprints")

    content_key = ["n_records", *_DIGEST_COLUMNS]
    original = F.col("original")
    originals = files.groupBy(*content_key).agg(
        F.min(F.struct(*file_key)).alias("original")
    )
    return (
        lookup_join(files, originals, content_key)
        .filter(F.struct(*file_key) > original)
        .select(
            *file_key,
            *(original[name].alias(f"original_{name}") for name in file_key),
            "n_records",
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count, file id range and ``declared`` flag per JSON field name and type."""
    return (
        explode_json_fields(lines.select("file_id", "line"))
        .groupBy("member_name", "json_kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .withColumn("declared", F.col("member_name").isin(*EVENT_FIELDS))
    )
