"""File sinks for append-only and snapshot datasets."""

import math
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir import filesystem
from eventweir.operators.joins import lookup_join
from eventweir.session import EVENT_WRITE_DEFAULTS, defaults_within
from eventweir.sinks.manifest import (
    Manifest,
    ManifestStore,
    Part,
    select_parts_to_compact,
)
from eventweir.sinks.receipt import WriteResult, executor_time_millis

MAX_ROWS_PER_FILE = 2_000_000
# Generated names contain "+", which is not allowed in load ids, so the two cannot collide.
LOAD, MERGED = "load_id=", "load_id=merged+"

# Parts of at least this size do not benefit from further compaction.
_COMPACTED_PART_BYTES = 1 << 30
_TARGET_FILE_BYTES = 32 << 20
_MAX_SCANS_PER_COMPACTION = 64
_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    # Published directories are always complete, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# monotonically_increasing_id() stores the row number in this many bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with read and write options for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV = FileFormat(
    "csv",
    _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
    # them when nullValue is set to a different sentinel.
    _CSV_DIALECT | {"multiLine": "true", "nullValue": "\0null\0"},
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``."""
    return df.select(*(F.col(column.name).cast(column.dataType) for column in schema))


def skip_replayed_load(df: DataFrame) -> WriteResult:
    """Evaluate a replayed load without storing it, so that streaming state is still committed."""
    df.write.format("noop").mode("append").save()
    return WriteResult(replayed=True)


@dataclass(frozen=True)
class Folder:
    """A dataset stored in subdirectories of ``path`` that share a schema and file format."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: FileFormat = PARQUET
    partition_by: str | None = None

    @property
    def manifests(self) -> ManifestStore:
        """The manifest store that tracks which subdirectories belong to the dataset."""
        return ManifestStore(self.spark, self.path)

    def write_parts(self, df: DataFrame, name: str) -> tuple[list[Part], WriteResult]:
        """Write ``df``, unless empty, to a subdirectory ``name``, one per partition if partitioned.

        Subdirectories already published by an interrupted attempt are left unchanged.
        """
        parts = []
        with filesystem.staging_folder(self.spark, self.path) as staging_dir:
            task_starts = self._write(df, staging_dir)
            if not task_starts:
                return [], WriteResult()
            partitions = (
                filesystem.list_visible_names(self.spark, staging_dir)
                if self.partition_by
                else [""]
            )
            for partition in partitions:
                staged_path, part_dir = posixpath.join(
                    staging_dir, partition
                ), posixpath.join(partition, name)
                parts.append(
                    Part(part_dir, filesystem.size_in_bytes(self.spark, staged_path))
                )
                if not filesystem.exists(self.spark, f"{self.path}/{part_dir}"):
                    self.manifests.publish(staged_path, part_dir)
        return parts, WriteResult(writers=lambda: self._writers(parts, task_starts))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts`` without listing any other directories."""
        return self._read(self.path, [f"{self.path}/{part.folder}" for part in parts])

    def _write(self, df: DataFrame, path: str) -> list[tuple[int, int]]:
        """Write ``df`` and return the partition id and start time of each task that wrote rows."""
        is_first_row = F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0
        task_start = F.when(
            is_first_row, F.struct(F.spark_partition_id(), executor_time_millis())
        )
        observation = Observation()
        observed_df = conform_to_schema(df, self.schema).withColumn(
            "_start", task_start
        )
        observed_df = observed_df.observe(
            observation, F.collect_list("_start").alias("starts")
        )
        writer = observed_df.drop("_start").write
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        with defaults_within(df.sparkSession, EVENT_WRITE_DEFAULTS):
            options = _WRITE_OPTIONS | dict(self.file_format.write_options)
            writer.save(path, self.file_format.name, **options)
        return list(map(tuple, observation.get["starts"]))

    def _read(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        options = {"basePath": base_path} if self.partition_by else {}
        reader = self.spark.read.format(self.file_format.name).schema(self.schema)
        df = reader.load(paths, **options, **self.file_format.read_options)
        return df.select(*self.schema.names)

    def _writers(
        self, parts: Sequence[Part], task_starts: list[tuple[int, int]]
    ) -> DataFrame:
        """Compute task metrics, taking ids from file names and end times from each task's last file."""
        writer_no = F.regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).cast(
            "int"
        )
        end_millis = F.unix_millis(F.max("_metadata.file_modification_time"))
        tasks = (
            self.read_parts(parts)
            .groupBy(writer_no.alias("writer_no"))
            .agg(F.count("*").alias("writer_rows"), end_millis.alias("closed"))
            .join(
                self.spark.createDataFrame(task_starts, "writer_no int, started long"),
                "writer_no",
            )
        )
        # Clamp to zero because file modification times have a coarser resolution than the clock.
        seconds = F.greatest(F.col("closed") - F.col("started"), F.lit(0)) / 1000
        return tasks.select("writer_no", "writer_rows", seconds.alias("writer_seconds"))


@dataclass(frozen=True)
class AppendFolder(Folder):
    """An append-only dataset with one ``load_id=ID`` subdirectory per load.

    With ``partition_by``, these are nested inside the partition directories. Small parts are
    compacted into one whenever ``merge_every`` of them accumulate. Writer schemas may differ in
    their trailing columns.
    """

    merge_every: int = 16

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the dataset at ``path`` using the definition stored in its manifest."""
        definition = ManifestStore(spark, path).latest().definition
        if "file_format" not in definition:
            raise FileNotFoundError(f"there is no append-only dataset at {path}")
        schema = StructType.fromJson(definition["schema"])
        return cls(
            spark,
            path,
            schema,
            FileFormat(**definition["file_format"]),
            definition["partition_by"],
        )

    def create_if_absent(self) -> None:
        """Commit an initial manifest if none exists, so that the empty dataset can be opened."""
        if not (manifest := self._latest()).version:
            self.manifests.commit(manifest)

    def append(self, df: DataFrame, load_id: str | None = None) -> WriteResult:
        """Append ``df`` atomically, unless it is empty or ``load_id`` is already committed."""
        manifest = self._latest()
        if manifest.has(load_id):
            return skip_replayed_load(df)
        manifest = self._merge(
            manifest,
            lambda candidates: select_parts_to_compact(candidates, self.merge_every),
        )
        parts, result = self.write_parts(
            df, LOAD + (load_id or f"once+{uuid.uuid4().hex}")
        )
        if parts:
            self.manifests.commit(manifest, parts, load_id=load_id)
        return result

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose ``keys`` are not already stored, so that reruns are idempotent."""
        self.append(lookup_join(df, self.read().select(*keys), keys, "left_anti"))

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read all partitions, or only those whose string value passes ``partition_filter``."""
        parts = self.manifests.latest().parts
        return self.read_parts(
            [
                p
                for p in parts
                if not partition_filter or partition_filter(_get_partition_value(p))
            ]
        )

    def compact(self) -> None:
        """Compact all small parts in each partition without changing rows or affecting readers."""
        self._merge(
            self._latest(), lambda candidates: candidates if len(candidates) > 1 else []
        )

    def expire(self, older_than: timedelta) -> None:
        """Delete directories that this run wrote and then compacted at least ``older_than`` ago."""
        self.manifests.expire(older_than)

    def obsolete_folders(self) -> list[str]:
        """Return the directories needed only by readers that started before a compaction."""
        manifest = self.manifests.latest()
        partition_glob = f"{self.partition_by}=*/" if self.partition_by else ""
        unreferenced = self.manifests.unused(manifest, f"{partition_glob}{LOAD}*")
        # Directories from an interrupted load are not obsolete because its replay will reuse them.
        load_ids = {path: path.rpartition(LOAD)[2] for path in unreferenced}
        return [
            path
            for path, load_id in load_ids.items()
            if "+" in load_id or manifest.has(load_id)
        ]

    def _latest(self) -> Manifest:
        """Return the latest manifest, with its schema widened to include this writer's columns."""
        manifest = self.manifests.latest()
        stored_schema = StructType.fromJson(
            manifest.definition.get("schema", {"fields": []})
        )
        layout = {
            "file_format": asdict(self.file_format),
            "partition_by": self.partition_by,
        }
        layout_matches = (
            not manifest.version or layout.items() <= manifest.definition.items()
        )
        field_pairs = zip(stored_schema, self.schema)
        columns_match = all(
            old.simpleString() == new.simpleString() for old, new in field_pairs
        )
        if not (layout_matches and columns_match):
            raise ValueError(
                f"{self.path} holds another dataset: {stored_schema.simpleString()}"
            )
        merged_schema = max(stored_schema, self.schema, key=len)
        return replace(
            manifest, definition=layout | {"schema": merged_schema.jsonValue()}
        )

    def _merge(
        self, manifest: Manifest, select_parts: Callable[[list[Part]], list[Part]]
    ) -> Manifest:
        candidates = defaultdict(list)
        for part in manifest.parts:
            if part.n_bytes < _COMPACTED_PART_BYTES:
                candidates[_get_partition_value(part)].append(part)
        selected = {
            partition: select_parts(parts) for partition, parts in candidates.items()
        }
        source_parts = [part for parts in selected.values() for part in parts]
        if not source_parts:
            return manifest
        widened_dataset = replace(
            self, schema=StructType.fromJson(manifest.definition["schema"])
        )
        df = widened_dataset._in_few_tasks(
            [parts for parts in selected.values() if parts]
        )
        compacted_parts = [
            replace(
                part,
                n_loads=sum(
                    source.n_loads for source in selected[_get_partition_value(part)]
                ),
            )
            for part in widened_dataset.write_parts(df, MERGED + uuid.uuid4().hex)[0]
        ]
        return self.manifests.commit(manifest, compacted_parts, source_parts)

    def _in_few_tasks(self, partitions: Sequence[list[Part]]) -> DataFrame:
        """Read each partition's parts with one task per target output file.

        Partitions scanned separately need no shuffle. Those with a very small share of the bytes
        are combined into one scan and one shuffle to keep the query plan small.
        """
        threshold_bytes = sum(map(_total_bytes, partitions)) / _MAX_SCANS_PER_COMPACTION
        scans = [
            self.read_parts(parts).coalesce(
                math.ceil(_total_bytes(parts) / _TARGET_FILE_BYTES)
            )
            for parts in partitions
            if _total_bytes(parts) > threshold_bytes
        ]
        if remaining := [
            part
            for parts in partitions
            if _total_bytes(parts) <= threshold_bytes
            for part in parts
        ]:
            scans.append(
                self.read_parts(remaining).hint("rebalance", self.partition_by)
            )
        # The empty input stops Spark from collapsing a union of single-task scans into one task.
        empty_df = self.spark.range(0).drop("id")
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), [*scans, empty_df]
        )


class SnapshotFolder(Folder):
    """A dataset written as full snapshots, with one numbered subdirectory per version."""

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the next version without affecting readers of older versions."""
        latest_path = filesystem.get_last_path(self.spark, self.path)
        version = int(posixpath.basename(latest_path)) + 1 if latest_path else 1
        with filesystem.staging_folder(self.spark, self.path) as staging_dir:
            self._write(df, staging_dir)
            filesystem.publish(self.spark, staging_dir, f"{self.path}/{version:06d}")

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        latest_path = filesystem.get_last_path(self.spark, self.path)
        has_rows = latest_path and filesystem.get_last_path(self.spark, latest_path)
        return self._read(latest_path, [latest_path] if has_rows else [])


def _total_bytes(parts: Sequence[Part]) -> int:
    return sum(part.n_bytes for part in parts)


def _get_partition_value(part: Part) -> str:
    return posixpath.dirname(part.folder).partition("=")[2]
