"""A merge-on-read Parquet table with one row per key.

Event ids are random, so even a small load touches every part of a large table, and copy-on-write
would rewrite everything. An upsert therefore only appends its own rows, and reads merge them into
the latest snapshot with a join. Small loads are compacted together, so a read opens few
directories. The snapshot is rewritten only once the changes reach a quarter of its size, which
keeps the total write volume proportional to the data.

    _manifests/     the table definition, active data directories, and committed loads
    snapshots/      the table as of its last full compaction
    changes/        the upserts since that compaction
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from eventweir.operators.dedupe import last_per_key
from eventweir.operators.repeats import DuplicateKeyFilter
from eventweir.schema import build_schema
from eventweir.sinks.folders import Folder, skip_replayed_load
from eventweir.sinks.manifest import (
    Manifest,
    ManifestStore,
    Part,
    select_parts_to_compact,
)
from eventweir.sinks.receipt import WriteResult

_COMPACTION_SIZE_RATIO = 0.25
_SNAPSHOTS, _CHANGES = "snapshots", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with ``keys`` as its unique, non-null primary key.

    The last write wins, unless ``precedence`` lists columns: then the row with the highest values
    wins, regardless of write order. Files are sorted by the SQL expressions in ``cluster_by`` to
    enable data skipping on their columns. Change parts are compacted whenever ``merge_every`` of
    them have accumulated.

    The table stores its definition and rejects use with a different schema, key or precedence.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    merge_every: int = 16

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the table at ``path`` using its stored definition."""
        definition = ManifestStore(spark, path).latest().definition
        if "keys" not in definition:
            raise FileNotFoundError(f"there is no keyed table at {path}")
        return cls(
            spark,
            path,
            **definition | {"schema": StructType.fromJson(definition["schema"])},
        )

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table, optionally populated from ``df``. Do nothing if it already exists."""
        if (manifest := self._latest()).version:
            return
        parts = []
        if df is not None:
            missing_columns = {
                name: F.lit(None)
                for name in self.schema.names
                if name not in df.columns
            }
            parts = self._write_clustered(
                df.withColumns(missing_columns), _SNAPSHOTS, manifest
            )
        self._manifests.commit(manifest, parts)

    def upsert(
        self,
        df: DataFrame,
        load_id: str | None = None,
        delete_when: Column | None = None,
    ) -> WriteResult:
        """Atomically upsert ``df`` (one row per key); rows matching ``delete_when`` are deletes.

        An empty load is not committed, nor is one whose ``load_id`` was already applied. This
        makes replays idempotent, even if the rows were computed from the table itself.
        """
        manifest = self._latest()
        if manifest.has(load_id):
            return skip_replayed_load(df)
        manifest = self._merge_if_due(manifest)
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        changes_df = df.withColumns(
            {"change_no": F.lit(manifest.version), "deleted": is_deleted}
        )
        if self.cluster_by:
            changes_df = changes_df.sortWithinPartitions(*map(F.expr, self.cluster_by))
        parts, result = self._files(_CHANGES).write_parts(
            changes_df, _new_name(_CHANGES, manifest)
        )
        if parts:
            self._manifests.commit(manifest, parts, load_id=load_id)
        return result

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current version of the table. Later upserts do not affect the result.

        ``predicate`` is pushed down to all files before the merge, so it also skips old changes.
        Once it matches one version of a row, it must match every later version.
        """
        manifest, predicate = self._latest(), (
            F.lit(True) if predicate is None else predicate
        )
        return self._merged(
            manifest, *(df.filter(predicate) for df in self._stored(manifest))
        )

    def compact(self) -> None:
        """Compact all changes into a new snapshot, so that reads are plain scans again."""
        if _filter_parts_by_kind(manifest := self._latest(), _CHANGES):
            self._compact(manifest)

    def expire(self, older_than: timedelta) -> None:
        """Delete versions written by this run and superseded at least ``older_than`` ago."""
        self._manifests.expire(older_than)

    def obsolete_folders(self) -> list[str]:
        """List the directories needed only by readers that started before a compaction."""
        return self._manifests.unused(self._latest(), f"{{{_SNAPSHOTS},{_CHANGES}}}/*")

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, self.path)

    def _files(self, kind: str) -> Folder:
        metadata_fields = (
            {"change_no": LongType(), "deleted": BooleanType()}
            if kind == _CHANGES
            else {}
        )
        return Folder(
            self.spark, self.path, build_schema(self.schema, **metadata_fields)
        )

    def _latest(self) -> Manifest:
        manifest = self._manifests.latest()
        expected = {
            "schema": self.schema.toNullable().jsonValue(),
            "keys": list(self.keys),
            "precedence": list(self.precedence),
        }
        mismatches = [
            name for name in expected if manifest.definition.get(name) != expected[name]
        ]
        if manifest.version and mismatches:
            raise ValueError(
                f"the table at {self.path} has another {' and '.join(mismatches)}"
            )
        return replace(
            manifest, definition=expected | {"cluster_by": list(self.cluster_by)}
        )

    def _stored(self, manifest: Manifest) -> list[DataFrame]:
        """Read the snapshot and the changes as separate DataFrames."""
        kinds = _SNAPSHOTS, _CHANGES
        return [
            self._files(kind).read_parts(_filter_parts_by_kind(manifest, kind))
            for kind in kinds
        ]

    def _merged(
        self, manifest: Manifest, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        n_parts = len(_filter_parts_by_kind(manifest, _CHANGES))
        keys = list(self.keys)
        if not n_parts:
            return snapshot_df
        unchanged_df = snapshot_df.join(changes_df.select(*keys), keys, "left_anti")
        if self.precedence:
            matched_df = snapshot_df.join(changes_df.select(*keys), keys, "left_semi")
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        deduped_df = (
            self._winners(changes_df) if self.precedence or n_parts > 1 else changes_df
        )
        active_df = deduped_df.filter(~F.col("deleted").eqNullSafe(True))
        return active_df.select(*self.schema.names).unionByName(unchanged_df)

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self.keys, [*self.precedence, "change_no"])

    def _merge_if_due(self, manifest: Manifest) -> Manifest:
        if not (
            parts_to_compact := select_parts_to_compact(
                _filter_parts_by_kind(manifest, _CHANGES), self.merge_every
            )
        ):
            return manifest
        deduped_df = self._winners(self._files(_CHANGES).read_parts(parts_to_compact))
        (merged_part,) = self._write_clustered(deduped_df, _CHANGES, manifest)
        merged_part = replace(
            merged_part, n_loads=sum(part.n_loads for part in parts_to_compact)
        )
        manifest = self._manifests.commit(manifest, [merged_part], parts_to_compact)
        change_bytes, snapshot_bytes = (
            sum(part.n_bytes for part in _filter_parts_by_kind(manifest, kind))
            for kind in (_CHANGES, _SNAPSHOTS)
        )
        return (
            self._compact(manifest)
            if change_bytes >= _COMPACTION_SIZE_RATIO * snapshot_bytes
            else manifest
        )

    def _compact(self, manifest: Manifest) -> Manifest:
        """Write a new snapshot, merging keys with multiple versions and copying the rest."""
        snapshot_df, changes_df = self._stored(manifest)
        versions_df = changes_df.unionByName(snapshot_df, allowMissingColumns=True)
        duplicate_filter = DuplicateKeyFilter.among(versions_df, self.keys)
        (matched_df, unchanged_df), (updates_df, new_df) = duplicate_filter.split(
            snapshot_df
        ), duplicate_filter.split(changes_df)
        inserts_df = new_df.filter(~F.col("deleted")).select(*self.schema.names)
        df = (
            self._merged(manifest, matched_df, updates_df)
            .unionByName(unchanged_df)
            .unionByName(inserts_df)
        )
        # Without a shuffle, the output would have as many small files as the input.
        df = df if self.cluster_by else df.hint("rebalance")
        parts = self._write_clustered(df, _SNAPSHOTS, manifest)
        return self._manifests.commit(manifest, parts, manifest.parts)

    def _write_clustered(
        self, df: DataFrame, kind: str, manifest: Manifest
    ) -> list[Part]:
        if self.cluster_by:
            sort_exprs = list(map(F.expr, self.cluster_by))
            # Include the keys to avoid skew when many rows share the same clustering values.
            df = df.repartitionByRange(*sort_exprs, *self.keys).sortWithinPartitions(
                *sort_exprs
            )
        return self._files(kind).write_parts(df, _new_name(kind, manifest))[0]


def _filter_parts_by_kind(manifest: Manifest, kind: str) -> list[Part]:
    return [part for part in manifest.parts if part.folder.startswith(kind)]


def _new_name(kind: str, manifest: Manifest) -> str:
    return f"{kind}/{manifest.version + 1:010d}-{uuid.uuid4().hex[:12]}"
