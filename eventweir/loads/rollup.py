"""A daily product rollup that is updated incrementally from each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from eventweir.functions.measures import is_purchase, is_view, sum_money, total
from eventweir.functions.times import utc_date
from eventweir.loads.merge import last_writes
from eventweir.schema import EVENT_KEY, MONEY_TOTAL_TYPE, build_schema
from eventweir.scratch import materialize
from eventweir.sinks.keyed_table import KeyedTable
from eventweir.sinks.totals import upsert_totals

_GROUP_KEY_SCHEMA = build_schema(product_id=LongType(), event_date=DateType())
_FACT_COLUMNS = ["product_id", "event_timestamp", "event_type", "price"]


def create_rollup(spark: SparkSession, path: str, stored: DataFrame) -> KeyedTable:
    """Open the rollup at ``path``, first building it from ``stored`` if it does not exist."""
    count_fields = dict.fromkeys(["n_events", "n_views", "n_purchases"], LongType())
    schema = build_schema(_GROUP_KEY_SCHEMA, **count_fields, revenue=MONEY_TOTAL_TYPE)
    rollup = KeyedTable(
        spark, path, schema, _GROUP_KEY_SCHEMA.names, cluster_by=["event_date"]
    )
    rollup.create_if_absent(_aggregate_daily_totals(_with_weight(stored, 1)))
    return rollup


def refresh_rollup(
    rollup: KeyedTable, stored: DataFrame, staged: DataFrame, load_id: str
) -> None:
    """Update ``rollup``, which currently reflects ``stored``, for the merge of ``staged``.

    Replaced rows are subtracted from their old groups and incoming rows are added to theirs, so a
    correction may move an event to another product or day. Empty groups are deleted.
    The refresh is idempotent per ``load_id``.
    """
    incoming = last_writes(staged.select("stage_id", *EVENT_KEY, *_FACT_COLUMNS))
    replaced = stored.join(incoming, list(EVENT_KEY), "left_semi")
    increments = _aggregate_daily_totals(
        _with_weight(incoming, 1).unionByName(_with_weight(replaced, -1))
    )
    upsert_totals(
        rollup,
        materialize(increments, "increments"),
        load_id,
        delete_when=F.col("n_events") == 0,
    )


def _with_weight(events: DataFrame, weight: int) -> DataFrame:
    return events.select(*_FACT_COLUMNS, F.lit(weight).alias("weight"))


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    weight = F.col("weight")
    return events.groupBy(
        "product_id", utc_date("event_timestamp").alias("event_date")
    ).agg(
        total(weight).alias("n_events"),
        total(F.when(is_view(), weight)).alias("n_views"),
        total(F.when(is_purchase(), weight)).alias("n_purchases"),
        sum_money(F.when(is_purchase(), weight * F.col("price"))).alias("revenue"),
    )
