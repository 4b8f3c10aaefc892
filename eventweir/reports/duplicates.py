"""Duplicate detection and deduplication for event deliveries. Ids are compared as exact strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.dedupe import first_per_key
from eventweir.operators.joins import lookup_join
from eventweir.operators.validation import BUSINESS_RULES, Rule, passes_rules
from eventweir.schema import EVENT_FIELDS, EVENT_KEY, PAYLOAD_FIELDS

_NUM_SALT_BUCKETS = 64


def deduplicate_by_event_time(deliveries: DataFrame) -> DataFrame:
    """Return the delivery with the earliest event time for each event id, with its delivery count.

    Null timestamps sort last and ties are broken by delivery order, so the result is deterministic.
    """
    order_by = [F.col("event_timestamp").isNull(), "event_timestamp", "delivery_id"]
    events = deliveries.select("delivery_id", *EVENT_FIELDS)
    return first_per_key(events, EVENT_KEY, order_by, n_copies=F.count("*"))


def find_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Summarise each duplicated id. ``n_versions`` is 1 for retries and higher for conflicts."""
    # Most ids are unique, so filter to duplicates before the expensive distinct counts.
    return (
        _filter_to_duplicate_ids(deliveries.filter(F.col("event_id").isNotNull()))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct(F.struct(*PAYLOAD_FIELDS)).alias("n_versions"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def unseen(deliveries: DataFrame, *seen_dfs: DataFrame) -> DataFrame:
    """Return the first delivery of each event id that is not in any of ``seen_dfs``.

    Seen ids are unioned in with a null ``delivery_id``, which sorts first, to avoid an anti join.
    """
    candidates = deliveries.select("delivery_id", *EVENT_FIELDS)
    for seen_df in seen_dfs:
        candidates = candidates.unionByName(
            seen_df.select(*EVENT_KEY), allowMissingColumns=True
        )
    return first_per_key(candidates, EVENT_KEY, ["delivery_id"]).dropna(
        subset="delivery_id"
    )


def find_shadowed_events(
    deliveries: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Return the first valid delivery of each event lost because its first delivery was invalid."""
    validated = deliveries.filter(F.col("event_id").isNotNull()).select(
        *EVENT_FIELDS, "delivery_id", passes_rules(rules).alias("is_valid")
    )
    deduplicated = first_per_key(
        validated,
        EVENT_KEY,
        [~F.col("is_valid"), "delivery_id"],
        blocking_delivery_id=F.min("delivery_id"),
        n_valid_copies=F.count_if("is_valid"),
    )
    return deduplicated.filter(
        F.col("delivery_id") > F.col("blocking_delivery_id")
    ).drop("is_valid")


def _filter_to_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose event id occurs more than once.

    The join is salted to handle key skew. A bit mask tracks the salt buckets used by each id, so
    only hot keys are replicated many times.
    """
    salted = deliveries.withColumn(
        "salt", F.pmod(F.hash("delivery_id"), F.lit(_NUM_SALT_BUCKETS))
    )
    id_stats = salted.groupBy("event_id").agg(
        F.count("*").alias("n_copies"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("mask"),
    )
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("mask", salt) == 1)
    duplicate_keys = id_stats.filter(F.col("n_copies") > 1).select(
        "event_id", F.explode(used_salts).alias("salt")
    )
    return lookup_join(salted, duplicate_keys, ["event_id", "salt"], "left_semi")
