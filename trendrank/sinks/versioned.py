"""Versioned tables with atomic partition-level updates."""

from collections import deque
from collections.abc import Callable, Collection, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendrank.sinks.ownership import claim_for_stream
from trendrank.storage import Folder

MANIFEST = "_manifest.json"

# A reader must finish within this many updates, after which the files in its snapshot may be deleted.
RETAINED_UPDATES = 10

# Number of similarly sized parts in a partition that triggers compaction.
PARTS_PER_MERGE = 8


class Part(NamedTuple):
    """The files that one version wrote for one partition."""

    partition: str
    version: int
    files: int
    size: int


class Manifest(NamedTuple):
    version: int
    partition_by: str | None
    parts: list[Part]
    progress: dict


class VersionedTable:
    """A Parquet table where each update creates a ``version=N`` folder containing only the rows that it writes.

    Each version's manifest lists the table's active parts and the updates applied so far, so a retry can detect
    whether an earlier attempt committed. Always read the table with ``read``, because the folders also contain
    superseded parts. The partition column, if any, must be a date or an integer.

    Writes use optimistic concurrency. On a version conflict, a writer retries with the next version number and fails
    only if the parts it is replacing are no longer active.

    A long-running writer deletes its own versions once they are no longer in use. The table's owner must clean up
    versions from earlier runs; ``list_superseded_folders`` lists the folders that can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ):
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = partition_by
        self._own_versions: set[int] = set()
        self._recently_used: deque[set[int]] = deque(maxlen=RETAINED_UPDATES)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later updates do not change the result."""
        return self.read_parts(self.parts(partitions))

    def parts(self, partitions: Collection | None = None) -> list[Part]:
        """Return the active parts of the given partitions (all by default), sorted by partition and version."""
        selected = None if partitions is None else set(map(str, partitions))
        return sorted(
            part
            for part in _read_manifest(self.folder).parts
            if selected is None or part.partition in selected
        )

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        folders = [
            self._within(self.folder / f"version={part.version}", part.partition)
            for part in parts
        ]
        return self.folder.read_parquet(folders, self.schema)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted({part.partition for part in self.parts()})

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def version(self) -> int:
        """Return the latest version number."""
        return _read_manifest(self.folder).version

    def holding(self, appends: Collection[tuple[object, int]]) -> set[Part]:
        """Return the active parts containing the rows from the given ``(partition, version)`` appends."""
        parts = self.parts([partition for partition, _ in appends])
        matches = set()
        for partition, version in appends:
            # Compaction merges a partition's latest parts, so rows end up in the first part at or after their version.
            matches.update(
                [
                    part
                    for part in parts
                    if part.partition == str(partition) and part.version >= version
                ][:1]
            )
        return matches

    def progress(self) -> dict:
        """Return the progress metadata recorded by committed updates."""
        return _read_manifest(self.folder).progress

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, based on the ``batch_id`` in the progress metadata."""
        claim_for_stream(self.folder)
        return batch_id <= self.progress().get("batch_id", -1)

    def replace(
        self, df: DataFrame, partitions: Collection | None = None, **progress
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df`` and record ``progress`` in the same commit."""
        replaced_parts = self.parts(partitions)
        staging_dir = self._stage(df)
        if partitions is not None and (
            unexpected := set(self._partitions_in(staging_dir))
            - set(map(str, partitions))
        ):
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        self._commit(staging_dir, replaced_parts, progress)

    def append(self, df: DataFrame, **progress) -> None:
        """Append ``df`` and record ``progress`` in the same commit."""
        self._commit(self._stage(df), [], progress)

    def adopt(self, folders_by_name: Mapping[str, Folder]) -> None:
        """Append folders already written in the table's layout, each in a separate commit that records its name."""
        manifest = None
        for name, folder in folders_by_name.items():
            manifest = self._commit(folder, [], {name: True}, manifest)

    def rewrite(
        self, parts: Collection[Part], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``parts`` by applying ``transform`` to their rows. Concurrently added parts are preserved."""
        if parts:
            self._commit(self._stage(transform(self.read_parts(parts))), parts, {})

    def merge_small_parts(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact small appended parts.

        To limit write amplification, an older part is skipped while it is larger than all newer parts combined.
        """
        parts_to_merge = []
        for _, parts in groupby(self.parts(), key=lambda part: part.partition):
            parts = list(parts)
            while parts and parts[0].size > sum(part.size for part in parts[1:]):
                del parts[0]
            parts_to_merge += parts if len(parts) >= PARTS_PER_MERGE else []
        self.rewrite(parts_to_merge, transform)

    def _stage(self, df: DataFrame) -> Folder:
        staging_dir = self.folder.staging()
        df.to(self.schema).write.parquet(
            staging_dir.path, partitionBy=self.partition_by
        )
        return staging_dir

    def _commit(
        self,
        staging_dir: Folder,
        replaced_parts: Collection[Part],
        progress: dict,
        base_manifest: Manifest | None = None,
    ) -> Manifest:
        base_manifest = base_manifest or _read_manifest(self.folder)
        if not set(replaced_parts).issubset(base_manifest.parts):
            raise ValueError(
                f"another writer has replaced the same rows of {self.folder.path}"
            )
        version = base_manifest.version + 1
        new_parts = [
            Part(value, version, *self._within(staging_dir, value).usage())
            for value in self._partitions_in(staging_dir)
        ]
        parts = sorted(set(base_manifest.parts).difference(replaced_parts)) + new_parts
        manifest = Manifest(
            version, self.partition_by, parts, base_manifest.progress | progress
        )
        staging_dir.write_json(MANIFEST, manifest._asdict())
        try:
            staging_dir.move_to(self.folder / f"version={version}")
        except FileExistsError:
            (staging_dir / MANIFEST).remove()
            return self._commit(staging_dir, replaced_parts, progress)
        self._own_versions.add(version)
        self._remove_own_unused(in_use={version, *(part.version for part in parts)})
        return manifest

    def _remove_own_unused(self, in_use: set[int]) -> None:
        self._recently_used.append(in_use)
        for version in self._own_versions.difference(*self._recently_used):
            (self.folder / f"version={version}").remove()
            self._own_versions.remove(version)

    def _partitions_in(self, version_dir: Folder) -> list[str]:
        return version_dir.values_of(self.partition_by) if self.partition_by else [""]

    def _within(self, version_dir: Folder, partition: str) -> Folder:
        return (
            version_dir / f"{self.partition_by}={partition}"
            if self.partition_by
            else version_dir
        )


def list_superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the folders of a versioned table that contain no active parts."""
    table_dir = Folder(spark, table_path)
    manifest = _read_manifest(table_dir)
    partition_col, superseded = manifest.partition_by, []
    for version in sorted(
        v for v in map(int, table_dir.values_of("version")) if v < manifest.version
    ):
        folder = table_dir / f"version={version}"
        if active := {
            part.partition for part in manifest.parts if part.version == version
        }:
            superseded += [
                folder / f"{partition_col}={value}"
                for value in folder.values_of(partition_col)
                if value not in active
            ]
        else:
            superseded.append(folder)
    return [folder.path for folder in superseded]


def _read_manifest(table_dir: Folder) -> Manifest:
    version = max(map(int, table_dir.values_of("version")), default=0)
    if not version:
        return Manifest(0, None, [], {})
    manifest = Manifest(**(table_dir / f"version={version}").read_json(MANIFEST))
    return manifest._replace(parts=[Part(*part) for part in manifest.parts])
