"""Write large numbers of small text files."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir import filesystem


def write_partitioned_text(
    df: DataFrame, partition_col: str, text_col: str, output_dir: str
) -> None:
    """Write ``text_col`` to one file per value of ``partition_col``, in a new ``output_dir``.

    Each file goes in a ``partition_col=VALUE`` subfolder. The values must be path-safe without
    escaping, and ``df`` must already be partitioned and sorted by them.

    On a mounted disk, tasks write the files directly. For each file, Hadoop would add a checksum
    file, do a single-threaded rename and, without its native library, spawn three ``chmod``
    processes. That overhead is many times the cost of writing a small file.
    """
    local_root = filesystem.mounted_path(df.sparkSession, output_dir)
    if local_root is None:
        df.select(partition_col, text_col).write.partitionBy(partition_col).text(
            output_dir
        )
        return

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(False) for column in batch.columns] for batch in batches
        )
        rows = (
            row
            for partition_values, lines in columns
            for row in zip(partition_values, lines)
        )
        for value, group_rows in groupby(rows, itemgetter(0)):
            partition_dir = Path(local_root, f"{partition_col}={value}")
            partition_dir.mkdir(exist_ok=True)
            # Use a hidden temp file so task retries replace whole files and partial writes stay hidden.
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.writelines(map(itemgetter(1), group_rows))
            temp_path.replace(partition_dir / "part-00000.txt")
        yield from ()

    Path(local_root).mkdir(parents=True)
    line_bytes = F.concat_ws("", text_col, F.lit("\n")).cast("binary")
    write_df = df.select(partition_col, line_bytes.alias(text_col)).mapInArrow(
        write_partition, f"{partition_col} string"
    )
    write_df.write.format("noop").mode("append").save()
