"""Running totals and previous rows without sending a whole key to one task.

A plain window sorts all rows of a key in a single task. Here the ordered rows are cut into blocks
instead. Each block is summarised, the summaries give every block the total of the blocks before
it, and the window then runs block by block, starting from that carried total.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventweir.functions import ColumnOrName, column
from eventweir.scratch import materialize
from eventweir.session import parallelism

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 16
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``values`` over the earlier rows and, unless
    ``exclusive``, the row itself. It is null while there is no value."""

    combine: Callable[[ColumnOrName], Column]
    values: ColumnOrName
    exclusive: bool = False


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add one column per fold, computed within ``keys`` along the ascending ``order``.

    ``block`` numbers the blocks and must never fall along ``order``. Without it, even blocks are
    found from a sample. ``frame`` is read more than once, so materialize it if it is costly.
    """
    if block is None:
        blocked, is_split = _with_sampled_blocks(frame, keys, order)
    else:
        blocked = frame.withColumn("_block", block)
        is_split = F.lit(True)
    rows = blocked.withColumns(
        {name: column(fold.values) for name, fold in folds.items()}
    )

    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = {
        name: fold.combine(name).over(earlier_blocks) for name, fold in folds.items()
    }
    carried = (
        rows.filter(is_split)
        .groupBy(*keys, "_block")
        .agg(*(fold.combine(name).alias(name) for name, fold in folds.items()))
        .withColumns(carries)
        .withColumn("_carried", F.lit(True))
    )

    in_block = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_last("_carried"), *order
    )
    results = {
        name: fold.combine(name).over(
            in_block.rowsBetween(Window.unboundedPreceding, -1 if fold.exclusive else 0)
        )
        for name, fold in folds.items()
    }
    return (
        rows.unionByName(carried, allowMissingColumns=True)
        .withColumns(results)
        .filter(F.col("_carried").isNull())
        .select(*frame.columns, *folds)
    )


def with_previous_row(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``previous``: the ``order`` and ``fields`` of the key's row before, if any."""
    previous = RunningAggregate(F.max, F.struct(*order, *fields), exclusive=True)
    return with_running_aggregates(frame, keys, order, {"previous": previous}, block)


def line_block() -> Column:
    """Blocks for the order ``line_no``: at most 16,384 lines each and 131,072 to a file."""
    return F.shiftright("line_no", 14)


def split_in_order(frame: DataFrame, key: str, n_parts: int) -> list[DataFrame]:
    """Cut ``frame`` into ``n_parts`` runs with equally many values of ``key``, which is never null.

    Where that does not come out even, the first runs end one value later. With fewer values than
    parts, each value is a part.
    """
    distinct = materialize(frame.select(key).distinct(), "keys")
    n_keys = distinct.count()
    last_ranks = [-(-part * n_keys // n_parts) for part in range(1, n_parts + 1)]
    ranked = with_running_aggregates(
        distinct, [], [key], {"rank": RunningAggregate(F.sum, F.lit(1))}
    )
    ends = sorted(
        row[key] for row in ranked.filter(F.col("rank").isin(last_ranks)).collect()
    )
    after = [F.lit(True), *(F.col(key) > end for end in ends)]
    return [
        frame.filter(later & (F.col(key) <= end)) for later, end in zip(after, ends)
    ]


def _with_sampled_blocks(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """The rows with their ``_block``, and whether a row's key is hot. Other keys are one block."""
    key = F.xxhash64(F.lit(0), *keys)
    position = F.struct(key.alias("key"), *order)
    positions = frame.select(position.alias("position"))
    cuts = _sample_block_boundaries(positions)

    # Evenly spaced cuts hit a key twice only if it has about a block's worth of rows or more.
    hot = {hashed for hashed, n in Counter(cut["key"] for cut in cuts).items() if n > 1}
    cuts = [cut for cut in cuts if cut["key"] in hot]
    # JSON carries the cuts back as one literal, with times exact and in no local zone.
    cut_type = ArrayType(positions.schema["position"].dataType)
    points = F.sort_array(
        F.from_json(F.lit(json.dumps(cuts)), cut_type, _TIMESTAMP_OPTIONS)
    )

    is_hot = key.isin(list(hot))
    block = F.col("_block")
    blocked = frame.withColumns(
        {"_position": F.when(is_hot, position), "_block": F.lit(0)}
    )
    # A binary search, unrolled so that it stays inside generated code.
    for step in (1 << bit for bit in reversed(range(len(cuts).bit_length()))):
        passed = F.col("_position") >= F.get(points, block + (step - 1))
        blocked = blocked.withColumn(
            "_block", block + F.when(passed, step).otherwise(0)
        )
    return blocked.drop("_position"), is_hot


def _sample_block_boundaries(positions: DataFrame) -> list[dict]:
    """Evenly spaced positions. How many are sampled follows from a capped number of blocks."""
    n_blocks = min(
        _BLOCKS_PER_PARTITION * parallelism(positions.sparkSession), _MAX_BLOCKS
    )
    fraction = min(1.0, n_blocks * _SAMPLES_PER_BLOCK / max(positions.count(), 1))
    evenly_spaced = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    sample = positions.sample(fraction, seed=0)
    return json.loads(
        sample.agg(F.to_json(evenly_spaced, _TIMESTAMP_OPTIONS)).first()[0]
    )
