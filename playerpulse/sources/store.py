"""A folder of tables written as numbered, immutable versions.

Each write goes to a fresh version folder. Spark's job commit writes ``_SUCCESS`` last, so a
folder without it is an interrupted write and readers skip it. Readers take the newest
committed version. This gives the guarantees the jobs need on any Hadoop-compatible file
system: a replace is atomic, a rerun after a stop leaves exactly one current copy, and a
write tagged with a version number that is already committed (a replayed streaming batch) is
skipped. Nothing is ever deleted; pruning old versions is left to housekeeping.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from playerpulse.session import checkpoint_dir, shared_folder


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access through the Hadoop API, so HDFS and object stores work alike
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbered(self, name: str, prefix: str) -> dict[int, str]:
        """Committed sub-folders ``<prefix><number>.<tag>`` of table ``name`` by number."""
        folder = f"{self.root}/{name}"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(self._path(folder)):
            child = status.getPath().getName()
            number = child[1:].split(".", 1)[0]
            if not (status.isDirectory() and child.startswith(prefix) and number.isdigit()):
                continue
            full = f"{folder}/{child}"
            if fs.exists(self._path(f"{full}/_SUCCESS")) and (int(number) not in found or full < found[int(number)]):
                found[int(number)] = full
        return found

    def _committed(self, name: str) -> dict[int, str]:
        return self._numbered(name, "v")

    def versions(self, name: str) -> list[int]:
        return sorted(self._committed(name))

    def latest_version(self, name: str) -> int | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def write(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as a version of table ``name`` and return the version number.

        Without ``version`` the next number is used (a replace). With it, an already
        committed version is left alone, which makes replays idempotent.
        """
        committed = self._committed(name)
        if version is None:
            version = (max(committed) + 1) if committed else 0
        elif version in committed:
            return version
        target = f"{self.root}/{name}/v{version:012d}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(target)
        return version

    # -- append-only tables: one committed part per batch number
    def _parts(self, name: str) -> dict[int, str]:
        return self._numbered(name, "p")

    def next_part(self, name: str) -> int:
        """The number after that of the newest part."""
        return max(self._parts(name), default=-1) + 1

    def append(self, name: str, df: DataFrame, batch: int) -> bool:
        """Append ``df`` as the part of batch ``batch``; a batch already committed is skipped.
        Returns whether a part was written."""
        if batch in self._parts(name):
            return False
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/p{batch:012d}.{uuid.uuid4().hex[:12]}")
        return True

    def _current(self, name: str) -> list[str]:
        """The folder of the newest snapshot of an append-only table and those of the parts after it."""
        snapshots, parts = self._numbered(name, "s"), self._parts(name)
        last = max(snapshots, default=-1)
        return ([snapshots[last]] if snapshots else []) + [parts[b] for b in sorted(parts) if b > last]

    def read_parts(self, name: str, schema=None) -> DataFrame | None:
        """The newest snapshot of an append-only table, if any, and every committed part after it, or None when there
        is neither yet."""
        folders = self._current(name)
        if not folders:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*folders)

    def snapshot(self, name: str, df: DataFrame) -> None:
        """Commit ``df`` as all that readers need of the parts committed so far."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/s{self.next_part(name) - 1:012d}.{uuid.uuid4().hex[:12]}")

    def growth(self, name: str) -> float:
        """How many times the stored bytes of its snapshot (or first part) an append-only table has gained since."""
        sizes = [self._fs(f).getContentSummary(self._path(f)).getLength() for f in self._current(name)]
        return sum(sizes[1:]) / sizes[0] if sizes else 0.0

    def read(self, name: str, version: int | None = None) -> DataFrame:
        committed = self._committed(name)
        if not committed:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        chosen = max(committed) if version is None else version
        return self.spark.read.parquet(committed[chosen])


def default_store(spark: SparkSession, data_dir: str | None = None, subfolder: str = "playerpulse") -> TableStore:
    """The store for outputs derived from ``data_dir``, under the cluster's shared checkpoint
    folder (a local session without one uses the warehouse). Each input folder gets its own store, so
    merging a source twice is idempotent and two sources never mix."""
    local = spark.sparkContext.master.startswith("local")
    base = checkpoint_dir(spark) or (spark.conf.get("spark.sql.warehouse.dir") if local else shared_folder(spark))
    root = f"{base.rstrip('/')}/{subfolder}"
    if data_dir:
        name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
        root = f"{root}/{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}"
    return TableStore(spark, root)
