"""DataFrame steps that the corpus operators share."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir import filesystem
from eventweir.operators.joins import lookup_join
from eventweir.scratch import create_scratch_dir, write_and_reopen
from eventweir.session import defaults_within

# What tells documents apart even where ids are null or repeated.
TEXT_KEY = ("doc_id", "text_hash")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_checkpoint_dirs: ContextVar[list[str]] = ContextVar("settled_folders")

Step = Callable[..., DataFrame]


def checkpoint_to_storage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared folder and free the shuffle files that it took to compute.

    Later steps read the written table, so a lost executor costs only the step in flight, and the
    executors' disks hold the shuffles of one step at a time.
    """
    spark = frame.sparkSession
    folder = create_scratch_dir(spark, purpose)
    _checkpoint_dirs.get([]).append(folder)
    with defaults_within(spark, _SHUFFLE_CLEANUP_CONF):
        return write_and_reopen(frame, f"{folder}/rows", spark)


def settled(step: Step) -> Step:
    """Have ``step`` settle its result, and then remove the tables that it settled on the way."""

    @wraps(step)
    def run(*arguments) -> DataFrame:
        outer = _checkpoint_dirs.set(on_the_way := [])
        try:
            result = step(*arguments)
        finally:
            _checkpoint_dirs.reset(outer)
        result = checkpoint_to_storage(result, step.__name__.strip("_"))
        for folder in on_the_way:
            filesystem.delete_owned_path(result.sparkSession, folder)
        return result

    return run


def text_key(id_column: str, text_column: str) -> list[Column]:
    """The ``TEXT_KEY`` columns of a document."""
    text_hash = F.xxhash64(text_column, F.isnull(text_column))
    return [F.col(id_column).alias("doc_id"), text_hash.alias("text_hash")]


def join_on_text_key(
    documents: DataFrame, facts: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Each of ``documents`` as the struct ``document``, with its ``TEXT_KEY``'s row of ``facts``.

    Inside the struct no column of the documents can clash with one of the facts.
    """
    wrapped = documents.select(
        F.struct("*").alias("document"), *text_key(id_column, text_column)
    )
    return lookup_join(wrapped, facts, TEXT_KEY)


def assign_component_ids(
    nodes: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Give each ``node`` the least id in its component as ``component_id``.

    A node that ``components`` does not list is a component by itself.
    """
    own = F.coalesce("component", "node")
    placed = nodes.join(components, "node", "left").withColumn("component", own)
    least = placed.groupBy("component").agg(F.min(id_column).alias("component_id"))
    return lookup_join(placed, least, ["component"], "inner")
