"""Approximate analytics using compact sketches and Bloom filters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from eventweir.functions.times import HOUR, seconds_between, time_bucket_start, utc_date
from eventweir.operators.summaries import with_rolling_aggregates
from eventweir.schema import build_schema
from eventweir.sinks.folders import SnapshotFolder
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.totals import upsert_totals

# 2^14 registers: at most 16 kB per day, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of a percentile is at most 1/2000 of the row count.
_PERCENTILE_ACCURACY = 2000
# The count error is at most about 3.5/4096 of the row count, which is less than 0.1%.
_MAX_TRACKED_KEYS = 4096
# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def user_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of event counts and HyperLogLog user sketches, keyed by UTC day."""
    schema = build_schema(
        event_date=DateType(), n_events=LongType(), users=BinaryType()
    )
    return KeyedTable(spark, path, schema, ["event_date"])


def add_to_user_sketches(
    sketches: KeyedTable, events: DataFrame, load_id: str | None
) -> None:
    """Merge newly loaded ``events`` into the daily user sketches."""
    daily_sketches = events.groupBy(
        utc_date("event_timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )
    upsert_totals(sketches, daily_sketches, load_id, combine={"users": F.hll_union_agg})


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day active users using only the daily sketches."""
    rolling_sketches = with_rolling_aggregates(
        sketches, "event_date", 7, week=F.hll_union_agg("users")
    )
    return rolling_sketches.select(
        "event_date",
        "n_events",
        F.hll_sketch_estimate("users").alias("users_1d"),
        F.hll_sketch_estimate("week").alias("users_7d"),
    )


def estimate_delay_percentiles(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from event time to arrival, per arrival hour."""
    delay = seconds_between("event_timestamp", "arrived_at")
    estimates = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        deliveries.filter(F.col("event_timestamp").isNotNull())
        .groupBy(time_bucket_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str] = ("user_id", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values making up at least ``min_share`` of a key column's non-null rows, in one pass.

    The threshold is lowered to 75% of ``min_share`` to avoid false negatives from sketch error.
    """
    threshold = 0.75 * min_share
    # Request one more item than can meet the threshold, since the sketch also ranks null.
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = max(_MAX_TRACKED_KEYS, 16 * top_k)
    summaries = [
        F.struct(
            F.lit(key).alias("key_name"),
            F.call_function(
                "approx_top_k", F.col(key), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
            F.count(key).alias("n_total"),
        )
        for key in keys
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("key_name", F.inline("top").alias("key_value", "n_estimate"), "n_total")
        .dropna(subset="key_value")
        .filter(F.col("n_estimate") >= threshold * F.col("n_total"))
    )


def bloom_filter_folder(spark: SparkSession, path: str) -> SnapshotFolder:
    """Return the snapshot folder for a Bloom filter of event ids, with one row per 64-bit word.

    All bits for an id are in the same word, so a lookup is an equi-join. Unlike a filter that is
    built on one node and broadcast, this one has no size limit.
    """
    return SnapshotFolder(
        spark,
        path,
        build_schema(word_no=LongType(), bits=LongType(), n_words=LongType()),
    )


def write_bloom_filter(folder: SnapshotFolder, events: DataFrame) -> None:
    """Overwrite ``folder`` with a Bloom filter of the ids in ``events``, about two bytes per id."""
    n_words = max(1, math.ceil(events.count() / _KEYS_PER_WORD))
    words = events.groupBy(_word_no(n_words)).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    folder.replace(words.withColumn("n_words", F.lit(n_words)))


def probe_bloom_filter(bloom_filter: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each distinct delivered id with ``maybe_stored``. False means it is definitely new."""
    first_row = bloom_filter.select("n_words").first()
    ids = deliveries.select("event_id").dropna().distinct()
    joined = ids.select(
        "event_id", _word_no(first_row.n_words if first_row else 1)
    ).join(bloom_filter.drop("n_words"), "word_no", "left")
    all_bits_set = F.col("bits").bitwiseOR(_bloom_bit_mask()) == F.col("bits")
    return joined.select(
        "event_id", all_bits_set.eqNullSafe(True).alias("maybe_stored")
    )


def _word_no(n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), "event_id"), F.lit(n_words)).alias(
        "word_no"
    )


def _bloom_bit_mask() -> Column:
    digest = F.xxhash64(F.lit("bits"), "event_id")
    low_bit = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        bit_position = F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", low_bit, bit_position))
    return mask
