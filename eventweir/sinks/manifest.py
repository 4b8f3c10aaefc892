"""Manifest files that track a sink's data directories and committed loads.

Each commit publishes the next manifest version. Readers and writers open only the latest one, so
they never need to list the data directories.
"""

import json
import re
import threading
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from eventweir import filesystem

_MANIFEST_DIR = "_manifests"
_MANIFESTS_PER_FOLDER = 1000
_LOAD_ID_PATTERN = re.compile(r"([\w.-]+?)(?:\.batch-([0-9]+))?", re.ASCII)

# Paths created by this process, per sink: those still active, and when the rest were superseded.
_owned_active_parts: dict[str, set[str]] = defaultdict(set)
_owned_superseded_parts: dict[str, dict[str, float]] = defaultdict(dict)
_OWNED_PARTS_LOCK = threading.Lock()


def batch_load_id(stream_id: str, batch_id: int) -> str:
    """Return the load id of a micro-batch. A sink tracks only the highest batch id per stream."""
    return f"{stream_id}.batch-{batch_id}"


@dataclass(frozen=True)
class Part:
    """A directory of data files in a sink, containing the rows from ``n_loads`` loads."""

    folder: str
    n_bytes: int
    n_loads: int = 1


@dataclass(frozen=True)
class Manifest:
    """A sink's state as of commit ``version``. ``marks`` holds each source's high-water mark."""

    version: int = 0
    definition: Mapping[str, object] = field(default_factory=dict)
    parts: Sequence[Part] = ()
    marks: Mapping[str, int] = field(default_factory=dict)

    def has(self, load_id: str | None) -> bool:
        """Return whether the load is already committed. A load without an id is always new."""
        if load_id is None:
            return False
        source, batch_id = _parse_load_id(load_id)
        return batch_id <= self.marks.get(source, -1)


@dataclass(frozen=True)
class ManifestStore:
    """Reads and commits manifests for the sink at ``path``."""

    spark: SparkSession
    path: str

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if the sink does not exist."""
        latest_dir = filesystem.get_last_path(
            self.spark, f"{self.path}/{_MANIFEST_DIR}"
        )
        if latest_dir is None:
            return Manifest()
        latest_path = filesystem.get_last_path(self.spark, latest_dir)
        payload = json.loads(filesystem.read_text(self.spark, latest_path))
        return Manifest(
            **payload | {"parts": [Part(**part) for part in payload["parts"]]}
        )

    def publish(self, staging_path: str, name: str) -> None:
        """Move ``staging_path`` into the sink as ``name``, which must not already exist."""
        filesystem.publish(self.spark, staging_path, f"{self.path}/{name}")
        with _OWNED_PARTS_LOCK:
            _owned_active_parts[self.path].add(name)

    def commit(
        self,
        base_manifest: Manifest,
        added: Sequence[Part] = (),
        removed: Sequence[Part] = (),
        load_id: str | None = None,
    ) -> Manifest:
        """Commit the version after ``base_manifest``. Fail if another writer committed it first."""
        mark_updates = [_parse_load_id(load_id)] if load_id else []
        new_manifest = replace(
            base_manifest,
            version=base_manifest.version + 1,
            parts=[
                *(part for part in base_manifest.parts if part not in removed),
                *added,
            ],
            marks=dict([*base_manifest.marks.items(), *mark_updates]),
        )
        directory, name = _get_manifest_location(new_manifest.version)
        with filesystem.staging_folder(self.spark, self.path) as staging_path:
            filesystem.write_text(
                self.spark, f"{staging_path}/{name}", json.dumps(asdict(new_manifest))
            )
            # Publish a new directory together with its first manifest, so it is never empty.
            if (
                base_manifest.version
                and directory == _get_manifest_location(base_manifest.version)[0]
            ):
                self.publish(f"{staging_path}/{name}", f"{directory}/{name}")
            else:
                self.publish(staging_path, directory)

        superseded = {
            "/".join(_get_manifest_location(base_manifest.version)),
            *(part.folder for part in removed),
        }
        with _OWNED_PARTS_LOCK:
            owned_paths = [
                name for name in _owned_active_parts[self.path] if name in superseded
            ]
            _owned_active_parts[self.path].difference_update(owned_paths)
            _owned_superseded_parts[self.path].update(
                dict.fromkeys(owned_paths, time.time())
            )
        return new_manifest

    def expire(self, older_than: timedelta) -> None:
        """Delete paths written by this process and superseded at least ``older_than`` ago.

        Data written by other runs is never deleted; use ``unused`` to list it.
        """
        cutoff = time.time() - older_than.total_seconds()
        with _OWNED_PARTS_LOCK:
            superseded = _owned_superseded_parts[self.path]
            for name in [
                name
                for name, superseded_at in superseded.items()
                if superseded_at <= cutoff
            ]:
                filesystem.delete_owned_path(self.spark, f"{self.path}/{name}")
                del superseded[name]

    def unused(self, manifest: Manifest, pattern: str) -> list[str]:
        """List the data directories that match the glob ``pattern`` but are not in ``manifest``."""
        depth = pattern.count("/") + 1
        referenced = {part.folder for part in manifest.parts}
        matched_paths = filesystem.glob_paths(self.spark, self.path, pattern)
        relative_paths = ("/".join(path.split("/")[-depth:]) for path in matched_paths)
        return [
            f"{self.path}/{name}" for name in relative_paths if name not in referenced
        ]


def select_parts_to_compact(parts: Iterable[Part], fan_in: int) -> list[Part]:
    """Group parts into tiers by load count and return those in tiers of at least ``fan_in`` parts.

    Tiered compaction keeps both the part count and the write amplification logarithmic in the
    number of loads.
    """
    tiers = defaultdict(list)
    for part in parts:
        tier = 0
        while fan_in ** (tier + 1) <= part.n_loads:
            tier += 1
        tiers[tier].append(part)
    return [
        part
        for tier_parts in tiers.values()
        if len(tier_parts) >= fan_in
        for part in tier_parts
    ]


def _get_manifest_location(version: int) -> tuple[str, str]:
    return (
        f"{_MANIFEST_DIR}/{version // _MANIFESTS_PER_FOLDER:07d}",
        f"{version:010d}.json",
    )


def _parse_load_id(load_id: str) -> tuple[str, int]:
    if not (match := _LOAD_ID_PATTERN.fullmatch(load_id)):
        raise ValueError(
            f"load id {load_id!r} is not made of letters, digits, '_', '.' and '-'"
        )
    return match[1], int(match[2] or 0)
