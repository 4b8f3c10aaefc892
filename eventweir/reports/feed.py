"""Data quality and load outcome reports for delivered events.

``deliveries`` has one row per delivery: ``delivery_id`` (the arrival order), ``batch_id``,
``arrived_at`` and the event fields, with the price as a monetary amount.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import total
from eventweir.functions.times import micros, micros_between, utc_date
from eventweir.functions.values import is_blank
from eventweir.operators.dedupe import first_per_key
from eventweir.operators.joins import lookup_join
from eventweir.operators.ordered import RunningAggregate, with_running_aggregates
from eventweir.operators.validation import (
    BUSINESS_RULES,
    TABLE_CONSTRAINTS,
    Rule,
    passes_rules,
    reasons,
    with_canonical_ids,
)
from eventweir.schema import EVENT_FIELDS, EVENT_KEY, PAYLOAD_FIELDS
from eventweir.scratch import materialize


def find_constraint_violations(
    deliveries: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Return the deliveries that pass ``rules`` but violate table constraints, with the reasons."""
    return deliveries.filter(
        passes_rules(rules) & ~passes_rules(TABLE_CONSTRAINTS)
    ).select("delivery_id", "event_id", reasons(TABLE_CONSTRAINTS).alias("violations"))


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Count rows, nulls, blank strings and exact distinct values per arrival date and field."""
    # Encode non-string fields as integers, which is cheaper than casting them to strings.
    numeric_exprs = {
        "user_id": F.col("user_id"),
        "product_id": F.col("product_id"),
        "price": F.col("price") * 100,
        "event_timestamp": F.unix_micros("event_timestamp"),
    }

    def build_field_struct(name: str) -> Column:
        text = F.lit(None) if name in numeric_exprs else F.col(name)
        return F.struct(
            F.lit(name).alias("field_name"),
            text.cast("string").alias("text"),
            numeric_exprs.get(name, F.lit(None)).cast("long").alias("number"),
        )

    value_counts = (
        deliveries.select(
            utc_date("arrived_at").alias("arrival_date"),
            F.inline(F.array(*map(build_field_struct, EVENT_FIELDS))),
        )
        .groupBy("arrival_date", "field_name", "text", "number")
        .count()
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return value_counts.groupBy("arrival_date", "field_name").agg(
        total("count").alias("n_rows"),
        total(F.when(is_null, F.col("count"))).alias("n_null"),
        total(F.when(is_blank("text"), F.col("count"))).alias("n_blank"),
        F.count_if(~is_null).alias("n_distinct"),
    )


def count_load_outcomes(
    deliveries: DataFrame, target: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Count deliveries by outcome (``fate``) of an upsert into ``target``; each is counted once."""
    grouped_by_id = with_canonical_ids(deliveries).groupBy("event_id")
    deduplicated = grouped_by_id.agg(
        F.min_by(passes_rules(rules), "delivery_id").alias("is_valid"),
        F.min_by(passes_rules(TABLE_CONSTRAINTS), "delivery_id").alias("fits"),
        (F.count("*") - 1).alias("n_dropped"),
    )
    target_ids = target.select("event_id", F.lit(True).alias("known"))
    has_id = F.col("event_id").isNotNull()
    in_target = F.col("known").isNotNull()
    is_valid = F.col("is_valid")
    meets_constraints = F.col("fits")
    outcome_counts = deduplicated.join(target_ids, "event_id", "left").agg(
        total(F.when(~has_id, F.col("n_dropped"))).alias("null_id_dropped"),
        total(F.when(has_id, F.col("n_dropped"))).alias("duplicate"),
        F.count_if(~is_valid).alias("invalid"),
        F.count_if(is_valid & ~meets_constraints).alias("refused"),
        F.count_if(is_valid & meets_constraints & in_target).alias("updated"),
        F.count_if(is_valid & meets_constraints & ~in_target).alias("inserted"),
    )
    return outcome_counts.unpivot([], outcome_counts.columns, "fate", "n_rows")


def reconcile(
    deliveries: DataFrame, target: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Reconcile the expected events against ``target`` for each event date.

    An event is expected if its first delivery is valid, and is counted as missing, equal or
    different. Unexpected events in ``target`` are counted in ``n_table_only``.
    """
    payload = F.struct(*PAYLOAD_FIELDS)
    keyed_deliveries = deliveries.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        "delivery_id",
        F.when(passes_rules(rules), payload).alias("expected"),
    )
    expected_events = first_per_key(
        keyed_deliveries, EVENT_KEY, ["delivery_id"]
    ).dropna(subset="expected")
    joined = expected_events.join(
        target.select("event_id", payload.alias("found")), "event_id", "full"
    )

    expected = F.col("expected")
    actual = F.col("found")
    event_date = utc_date(F.coalesce(expected, actual)["event_timestamp"])
    return joined.groupBy(event_date.alias("event_date")).agg(
        F.count_if(actual.isNull()).alias("n_missing"),
        F.count_if(expected == actual).alias("n_equal"),
        F.count_if(expected != actual).alias("n_different"),
        F.count_if(expected.isNull()).alias("n_table_only"),
    )


def count_watermark_drops(
    deliveries: DataFrame, thresholds_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Count the late rows a watermark would drop, per arrival date and delay threshold.

    A batch's high-water mark is the maximum event time across all earlier batches, excluding events
    timestamped after their arrival.
    """
    timestamped = deliveries.filter(F.col("event_timestamp").isNotNull())
    valid_event_time = F.when(
        F.col("event_timestamp") <= F.col("arrived_at"), F.col("event_timestamp")
    )
    batches = materialize(
        timestamped.groupBy("batch_id").agg(F.max(valid_event_time).alias("latest")),
        "batches",
    )
    high_water_marks = with_running_aggregates(
        batches,
        [],
        ["batch_id"],
        {"high_mark": RunningAggregate(F.max, "latest", exclusive=True)},
    )

    lateness = micros_between("event_timestamp", "high_mark")
    drop_counts = [
        F.struct(
            F.lit(threshold).alias("limit_minutes"),
            F.count("*").alias("n_rows"),
            F.count_if(lateness > micros(timedelta(minutes=threshold))).alias("n_late"),
        )
        for threshold in thresholds_minutes
    ]
    return (
        lookup_join(timestamped, high_water_marks.drop("latest"), ["batch_id"])
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(F.array(*drop_counts).alias("losses"))
        .select("arrival_date", F.inline("losses"))
    )
