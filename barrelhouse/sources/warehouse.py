"""A folder of Parquet tables with versioned, append-only storage.

Each table is a folder holding one sub-folder per written version
(``version=<sortable stamp>``). Replacing a table writes a new version; a version counts
once Spark's committer has marked it complete, so readers never see a half-written
table and a failed job leaves the previous version current. Appending adds files to the
current version. Nothing is ever deleted, which keeps earlier loads available for audit
and lets a failed refresh leave the old tables in place.

Several tables can change together: their new versions are written aside (``held=<stamp>``), and one
small file, a release, then names the current version of them all. Readers see all of the old tables
until that file exists and all of the new ones from then on.
"""

from __future__ import annotations

import itertools
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelhouse import fs

_counter = itertools.count()
_PREFIX = "version="
_HELD = "held="
_DROPPED = "_DROPPED"
_RELEASES = "_releases"


def new_version() -> str:
    """A name that sorts after all earlier ones."""
    now = time.time()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}"
    return f"{stamp}-{next(_counter):06d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Named tables under one root folder."""

    _write_prefix = _PREFIX

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str) -> list[str]:
        """Folders of all complete copies of a table, published or not, in the order they were written."""
        path = self.table_path(name)
        found = [d for d in fs.list_dirs(self.spark, path) if d.startswith((_PREFIX, _HELD))]
        return [f"{path}/{d}" for d in sorted(found, key=lambda d: d.split("=", 1)[1]) if fs.exists(self.spark, f"{path}/{d}/_SUCCESS")]

    def released(self) -> dict[str, list[str]]:
        """For each table that was published with others: when, and the folder that became current."""
        files = [f for f in fs.list_files(self.spark, f"{self.root}/{_RELEASES}") if f.endswith(".json")]
        return json.loads(fs.read_text(self.spark, max(files))) if files else {}

    def current_path(self, name: str) -> str | None:
        """Folder of the newest complete version; checks newest first, so it stays cheap
        however many versions accumulate."""
        path = self.table_path(name)
        since, released = self.released().get(name, ("", None))
        found = [d for d in fs.list_dirs(self.spark, path) if d.startswith(_PREFIX) and d[len(_PREFIX):] > since]
        for folder in sorted(found, reverse=True):
            if fs.exists(self.spark, f"{path}/{folder}/{_DROPPED}"):
                return None
            if fs.exists(self.spark, f"{path}/{folder}/_SUCCESS"):
                return f"{path}/{folder}"
        return f"{path}/{released}" if released else None

    def drop(self, name: str) -> None:
        """Make the table absent for readers; its versions stay, and it can be created anew."""
        if self.exists(name):
            fs.touch(self.spark, f"{self.table_path(name)}/{_PREFIX}{new_version()}/{_DROPPED}")

    def adopt(self, name: str, folder: str) -> None:
        """Make ``folder``, a sub-folder of the table's own that something else keeps adding to, its current copy."""
        if self.current_path(name) != f"{self.table_path(name)}/{folder}":
            stamp = new_version()
            fs.write_text(self.spark, f"{self.root}/{_RELEASES}/{stamp}.json", json.dumps(self.released() | {name: [stamp, folder]}))

    def superseded(self) -> list[tuple[str, str]]:
        """Table name and folder of every complete copy that readers do not see, unpublished ones included."""
        return [(name, folder) for name in fs.list_dirs(self.spark, self.root) if not name.startswith("_")
                for current in [self.current_path(name)] for folder in self.stored(name) if folder != current]

    def held(self) -> HeldWarehouse:
        """This warehouse with writes that readers only see once they are published."""
        return HeldWarehouse(self.spark, self.root)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name} does not exist in {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Replace the table's contents with ``df`` by writing a new version."""
        path = f"{self.table_path(name)}/{self._write_prefix}{new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_counted(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Replace the table with ``df`` and return the number of rows written.

        The count is observed while the rows are written, so no second pass reads them.
        """
        rows = Observation(f"rows_{name}")
        self.write(df.observe(rows, F.count(F.lit(1)).alias("rows")), name, partition_by)
        return int(rows.get["rows"])

    def write_many(self, frames: dict[str, DataFrame], parallelism: int = 4) -> dict[str, int]:
        """Replace several independent tables at once; returns rows written per table.

        Each table is its own Spark job, submitted from its own thread, so small tables do
        not wait for each other and the cluster's slots stay busy. If any write fails, the
        error is raised after the others finish, and every table that failed keeps its
        previous version.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
            futures = {name: pool.submit(self.write_counted, df, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}

    def append_many(self, frames: dict[str, DataFrame], parallelism: int = 4) -> None:
        """Append to several independent tables at once (one Spark job per table)."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
            futures = [pool.submit(self.append, df, name) for name, df in frames.items()]
        for future in futures:
            future.result()

    def append(self, df: DataFrame, name: str) -> str:
        """Add ``df``'s rows to the table, creating it if needed."""
        path = self.current_path(name)
        if path is None:
            return self.write(df, name)
        df.write.mode("append").parquet(path)
        return path

    def create(self, name: str, schema: T.StructType) -> None:
        """Create an empty table unless it exists."""
        if not self.exists(name):
            self.write(self.spark.createDataFrame([], schema), name)

    def reset(self, tables: dict[str, T.StructType]) -> None:
        """Make every listed table current and empty (earlier versions are kept)."""
        for name, schema in tables.items():
            self.write(self.spark.createDataFrame([], schema), name)

    def count(self, name: str) -> int:
        return self.read(name).count()


class HeldWarehouse(Warehouse):
    """Writes beside the current versions; ``publish`` makes everything written current.

    Reads see the current versions. What is never published stays where it was written.
    """

    _write_prefix = _HELD

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._written: list[str] = []

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        path = super().write(df, name, partition_by)
        self._written.append(path)
        return path

    def publish(self) -> None:
        """Make everything written current at once, by one file that names it.

        The file also repeats what earlier releases named, so readers need only the newest. One job publishes at a time.
        """
        stamp = new_version()
        named = self.released()
        for path in self._written:
            name, folder = path.removeprefix(f"{self.root}/").split("/")
            named[name] = [stamp, folder]
        fs.write_text(self.spark, f"{self.root}/{_RELEASES}/{stamp}.json", json.dumps(named))
        self._written = []
