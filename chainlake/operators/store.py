"""Stored Parquet tables whose old version stays readable until the new one is complete.

Every write goes to a folder of its own and never touches existing files.  What belongs to a
table is said by its newest version file, which lists the folders of each partition and is put
in place last, in one step.  A write that stops half way therefore changes nothing, a merge may
read the table it replaces, and only partitions that a merge touches are written again.
Replaying the same batch gives the same table.

Several tables can be replaced together: versions written to a draft count only once its
release file exists, which is put in place after all of them, in one step.

Folders that no version needs any more are left for the owner of the store to remove;
``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlake.operators.merge import union_all

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _partition(column: str, value) -> str:
    """Folder name of a partition; values are dates or numbers."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def _among(column: str, values: list) -> Column:
    """Whether a column has one of the values, null included."""
    named = F.col(column).isin([value for value in values if value is not None])
    return named | F.col(column).isNull() if None in values else named


RELEASES = "_releases"
# Up to so many keys of stored rows are sent to all tasks.
FEW_ROWS = 500_000
# Merges add folders to a partition until it has so many; the next one writes it as one folder.
MOST_FOLDERS = 16


class TableStore:
    """Tables below one root folder, one folder per table name."""

    def __init__(self, spark: SparkSession, root: str, release: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.release = release
        self.drafted: dict[str, int] = {}

    def draft(self) -> TableStore:
        """An empty store in the same place.  Its tables replace the ones here when it is published."""
        return TableStore(self.spark, self.root, uuid.uuid4().hex)

    def publish(self) -> None:
        """Put all tables of a draft in the place of the old ones at once."""
        for name, number in self.drafted.items():
            if max(self._numbers(name)) != number:
                raise RuntimeError(f"table {name} was written by another job at the same time")
        file, system = self._file(f"{self.root}/{RELEASES}/{self.release}")
        system.create(file, False).close()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Files of any file system that Spark can write to ------------------------------
    def _file(self, path: str):
        """A path and its file system."""
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        folder, system = self._file(path)
        return [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []

    def _numbers(self, name: str) -> list[int]:
        """Numbers of all versions, those of unpublished drafts included."""
        return [int(file[:-5]) for file in self._names(f"{self.path(name)}/versions") if file.endswith(".json")]

    def _version(self, name: str) -> dict | None:
        """The newest version that counts here: its schema and the folders of each partition."""
        released = {self.release} if self.release else {None, *self._names(f"{self.root}/{RELEASES}")}
        for number in sorted(self._numbers(name), reverse=True):
            file, system = self._file(f"{self.path(name)}/versions/{number}.json")
            stream = system.open(file)
            try:
                version = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            if version.get("release") in released:
                return version
        return None

    def _put_version(self, name: str, number: int, version: dict) -> None:
        target, system = self._file(f"{self.path(name)}/versions/{number}.json")
        draft, _ = self._file(f"{self.path(name)}/versions/{number}.{uuid.uuid4().hex}")
        stream = system.create(draft)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        if system.exists(target) or not system.rename(draft, target):
            raise RuntimeError(f"table {name} was written by another job at the same time")

    def _add(self, name: str, df: DataFrame, partition_col: str | None, replaced: set[str] | None) -> None:
        """Write rows as a new folder, then the version in which it takes the place of the ``replaced`` partitions.

        None replaces the whole table.
        """
        number = max(self._numbers(name), default=0) + 1
        old = self._version(name) or {"folders": {}}
        folder = f"batch={number}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option("compression", "zstd")
        writer = writer.partitionBy(partition_col) if partition_col else writer
        writer.parquet(f"{self.path(name)}/data/{folder}")
        kept = {} if replaced is None else {part: f for part, f in old["folders"].items() if part not in replaced}
        parts = [""]
        if partition_col:
            parts = [part for part in self._names(f"{self.path(name)}/data/{folder}") if "=" in part]
        folders = kept | {part: [*kept.get(part, []), folder] for part in parts}
        self._put_version(name, number, {"schema": df.schema.jsonValue(), "folders": folders, "release": self.release})
        self.drafted[name] = number

    # Tables ----------------------------------------------------------------------
    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written."""
        version = self._version(name)
        if version is None:
            return None
        schema = StructType.fromJson(version["schema"])
        base = f"{self.path(name)}/data"
        paths = [f"{base}/{folder}/{part}" for part, folders in version["folders"].items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)

    def unused_folders(self, name: str) -> list[str]:
        """Data folders of which the newest version needs nothing."""
        version = self._version(name) or {"folders": {}}
        used = {folder for folders in version["folders"].values() for folder in folders}
        base = f"{self.path(name)}/data"
        return [f"{base}/{folder}" for folder in self._names(base) if folder not in used]

    def write(self, name: str, df: DataFrame, partition_col: str | None = None) -> None:
        """Replace the whole table; ``df`` may read it."""
        self._add(name, df, partition_col, None)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an unpartitioned table; earlier rows stay as they are."""
        self._add(name, df, None, set())

    def merge(
        self,
        name: str,
        batch: DataFrame,
        keys: list[str],
        partition_col: str | None = None,
        keep: tuple[str, ...] = (),
        scope: Column | None = None,
        delete: DataFrame | None = None,
        parts: list | None = None,
        few: bool = False,
    ) -> None:
        """Delete stored rows whose key is in the batch (only those within ``scope``), insert the batch.

        ``delete`` gives the keys to delete when they are more than the batch's (for example
        every height of a re-delivered block, even if the new version has no rows).
        ``keep`` columns of a replaced row are carried onto the batch row with that key
        (for example the first ``inserted_timestamp``); the batch then needs one row per key.
        ``parts`` may list the partitions the merge touches when the caller already knows
        them (it saves reading others).  ``few`` says that the keys to delete fit every task's memory.

        Only partitions that lose rows are written again; others get the new rows beside the old ones.
        Stored rows to delete are first looked up by key.  If they are few, rows of the table and
        the batch are not shuffled.
        """
        target = self.read(name)
        if target is None:
            self.write(name, batch, partition_col)
            return
        batch = batch.select(*[c for c in target.columns if c in batch.columns],
                             *[c for c in batch.columns if c not in target.columns])
        in_scope = F.coalesce(scope, F.lit(False)) if scope is not None else F.lit(True)
        doomed = (delete if delete is not None else batch).select(*keys).distinct()
        doomed = F.broadcast(doomed) if few else doomed
        if parts is not None and partition_col:
            target = target.where(_among(partition_col, parts))
        kept = [c for c in keep if c in target.columns and c in batch.columns]
        narrow = target.where(in_scope).select(*dict.fromkeys([*keys, *kept, *([partition_col] if partition_col else [])]))
        met = narrow.join(doomed, _match(narrow, doomed, keys), "left_semi")
        found = met.groupBy(*([partition_col] if partition_col else [])).count().collect()
        count = sum(row["count"] for row in found)
        small = F.broadcast if count <= FEW_ROWS else lambda keyed: keyed
        full = {part for part, folders in self._version(name)["folders"].items() if len(folders) >= MOST_FOLDERS}
        if partition_col:
            hit = {row[0] for row in found}
            if full:
                new = batch.select(partition_col).distinct().collect()
                hit |= {row[0] for row in new if _partition(partition_col, row[0]) in full}
            region = target.where(_among(partition_col, list(hit)))
            replaced = {_partition(partition_col, value) for value in hit}
        else:
            types = dict(target.dtypes)
            whole = count or full or any(types.get(column, kind) != kind for column, kind in batch.dtypes)
            region, replaced = (target, None) if whole else (target.limit(0), set())
        gone = small(met.select(*keys).distinct())
        inside = region.where(in_scope)
        survivors = inside.join(gone, _match(inside, gone, keys), "left_anti")
        incoming = batch
        if kept and count:
            # The first value per key, so repeated stored keys never multiply batch rows.
            old = small(met.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
                *[F.min(c).alias(f"__old_{c}") for c in kept]))
            cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(old[f"__k_{k}"]) for k in keys])
            joined = batch.join(old, cond, "left")
            incoming = joined.select(
                *[F.coalesce(F.col(f"__old_{c}"), batch[c]).alias(c) if c in kept else batch[c]
                  for c in batch.columns]
            )
        # Partitions left without rows go with the others that are replaced.
        self._add(name, union_all([survivors, region.where(~in_scope), incoming]), partition_col, replaced)

    def replace_range(self, name: str, batch: DataFrame, partition_col: str, lower) -> None:
        """Replace every stored row whose partition value is at or after ``lower`` by the batch."""
        target = self.read(name)
        if target is None:
            self.write(name, batch, partition_col)
            return
        stored = target.where(F.col(partition_col) >= F.lit(lower)).select(partition_col)
        values = stored.union(batch.select(partition_col)).distinct().collect()
        self._add(name, batch.select(*target.columns), partition_col, {_partition(partition_col, row[0]) for row in values})
