"""Scratch directories on storage shared by all executors."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from eventweir import filesystem
from eventweir.session import WRITE_DEFAULTS, defaults_within, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is kept until the application exits."""
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return filesystem.make_temporary_folder(spark, shared_dir, purpose)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner the
    actual result size, so downstream joins broadcast it only when it is small enough.
    """
    spark = df.sparkSession
    return write_and_reopen(df, f"{create_scratch_dir(spark, purpose)}/rows", spark)


def write_and_reopen(df: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    """Write ``df`` to a new Parquet directory at ``path`` and read it back in ``read_session``."""
    with defaults_within(df.sparkSession, WRITE_DEFAULTS):
        df.write.parquet(path)
    return read_session.read.schema(df.schema).parquet(path)
