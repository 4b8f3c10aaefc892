"""Input helpers shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators.ordered import split_in_order
from eventweir.operators.ranges import balanced_range_predicates
from eventweir.scratch import materialize, create_scratch_dir
from eventweir.sources.csv_records import parse_csv
from eventweir.sources.files import stream_parquet
from eventweir.sources.landing import LandingZone
from eventweir.sources.replay import (
    ALL_FILES,
    Replay,
    get_delivery_count,
    replay_rows,
    write_text_files,
)
from eventweir.sources.tables import read_table, with_decimal_prices
from eventweir.streaming.lifecycle import Checkpoint


def create_stream_workspace(
    spark: SparkSession, purpose: str
) -> tuple[str, Checkpoint]:
    """Create a scratch directory and return it with a streaming checkpoint.

    The trigger interval is zero, so each delivery is processed as soon as it arrives.
    """
    work_dir = create_scratch_dir(spark, purpose)
    return work_dir, Checkpoint(f"{work_dir}/checkpoint", trigger_interval="0 seconds")


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the full event feed, with prices cast to decimal."""
    return with_decimal_prices(read_table(spark, sf_dir, "event_feed"))


def write_range_partitioned_copy(df: DataFrame, *order: str) -> DataFrame:
    """Materialize ``df`` range-partitioned by ``order`` so each delivery reads only its files."""
    return materialize(df.repartitionByRange(*order), "archive")


def replay_table(
    spark: SparkSession, sf_dir: str, work_dir: str, table_name: str, order: str
) -> tuple[DataFrame, Replay]:
    """Return a stream of ``table_name`` and the replay that feeds it in ranges of ``order``."""
    df = read_table(spark, sf_dir, table_name)
    predicates = balanced_range_predicates(
        df, order, get_delivery_count(spark, sf_dir, table_name)
    )
    replay = replay_rows(df, predicates, f"{work_dir}/landing")
    return stream_parquet(spark, replay.folder, df.schema, ALL_FILES), replay


def replay_feed(
    spark: SparkSession, sf_dir: str, work_dir: str, order: str = "delivery_id"
) -> tuple[DataFrame, Replay]:
    """Call ``replay_table`` on the event feed and cast prices to decimal."""
    feed, replay = replay_table(spark, sf_dir, work_dir, "event_feed", order)
    return with_decimal_prices(feed), replay


def replay_files(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str,
    file_format: str,
    n_deliveries: int | None = None,
) -> tuple[LandingZone, Replay]:
    """Return a landing zone and the replay that writes the archived CSV or JSON files to it."""
    table_name = f"{file_format}_lines"
    lines = write_range_partitioned_copy(
        read_table(spark, sf_dir, table_name), "file_id", "line_no"
    )
    deliveries = split_in_order(
        lines, "file_id", n_deliveries or get_delivery_count(spark, sf_dir, table_name)
    )
    replay = Replay(spark, f"{work_dir}/landing", deliveries, write_text_files)
    return LandingZone(replay.folder, file_format, ALL_FILES), replay


def read_quarantined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the headerless quarantine files from earlier runs into typed records."""
    return parse_csv(read_table(spark, sf_dir, "bad_records"), header=False)
