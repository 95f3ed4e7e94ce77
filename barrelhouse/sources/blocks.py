"""A table cut into blocks, of which a change rewrites only those that it touches.

Every row belongs to one block, such as a month of sale or a range of numbers. One small file lists the data files of all
blocks. A change writes new data files first and then a new list, so readers see all of it or nothing, and a job that breaks
off changes nothing for them. Data files are never altered or deleted. One job changes a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelhouse import fs
from barrelhouse.sources.warehouse import new_version

BLOCK = "_block"


class DataFile(NamedTuple):
    path: str
    size: int
    #: Written by a merge of its block's files.
    merged: bool


def _block_folder(path: str) -> str:
    """The folder in which one write has put all rows of a block."""
    before, after = path.split(f"/{BLOCK}=", 1)
    return f"{before}/{BLOCK}={after.split('/', 1)[0]}"


class BlockedTable:
    """Rows under one root folder; ``key`` is the SQL expression that gives a row's block as text."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = F.coalesce(F.expr(key).cast("string"), F.lit("none"))

    def _state(self) -> dict:
        lists = [f for f in fs.list_files(self.spark, f"{self.root}/_lists") if f.endswith(".json")]
        return json.loads(fs.read_text(self.spark, max(lists))) if lists else {"schema": None, "blocks": {}}

    def files(self) -> dict[str, list[DataFile]]:
        """The current data files of every block."""
        return {block: [DataFile(*f) for f in files] for block, files in self._state()["blocks"].items()}

    def read(self, blocks: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of some or all blocks; nothing if the table was never written."""
        state = self._state()
        if state["schema"] is None:
            return None
        schema = T.StructType.fromJson(state["schema"])
        wanted = state["blocks"] if blocks is None else set(blocks) & set(state["blocks"])
        # A write's files of a block stay or go together, so whole folders are listed, not each of many small files.
        paths = sorted({_block_folder(file[0]) for block in wanted for file in state["blocks"][block]})
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame) -> list[str]:
        """The blocks that hold or would hold the rows."""
        return [r[0] for r in rows.select(self.key).distinct().collect()]

    def write(self, rows: DataFrame, replaced: Iterable[str] = (), merged: bool = False, file_per: str | None = None) -> None:
        """Add rows and take out all earlier files of the blocks ``replaced``, in one step.

        With ``file_per`` the rows of each value of that column go to a data file of their own.
        """
        state, folder = self._state(), f"{self.root}/data/{new_version()}"
        if state["schema"]:
            rows = rows.select(*[field["name"] for field in state["schema"]["fields"]])
        named, columns = rows.withColumn(BLOCK, self.key), [BLOCK]
        if file_per:
            named, columns = named.withColumn("_part", F.col(file_per)).repartition("_part"), [BLOCK, "_part"]
        named.write.partitionBy(*columns).parquet(folder)
        gone = set(replaced)
        blocks = {block: files for block, files in state["blocks"].items() if block not in gone}
        for path, size in fs.walk_files(self.spark, folder):
            if path.endswith(".parquet"):
                block = unquote(path.split(f"/{BLOCK}=", 1)[1].split("/", 1)[0])
                blocks.setdefault(block, []).append(DataFile(path, size, merged))
        fs.write_text(self.spark, f"{self.root}/_lists/{new_version()}.json", json.dumps({"schema": rows.schema.jsonValue(), "blocks": blocks}))

    def merge_files(self, file_bytes: int = 128 << 20) -> list[str]:
        """Merge each block's files into as few of about ``file_bytes`` as hold it; returns the blocks that were rewritten.

        Blocks of one file, and blocks without new files since they were merged, stay as they are.
        """
        due = {block: files for block, files in self.files().items() if len(files) > 1 and not all(f.merged for f in files)}
        if not due:
            return []
        # Each new file is filled by one task: a block's first task, and how many it has.
        tasks, plan = 0, {}
        for block, files in sorted(due.items()):
            plan[block] = (tasks, -(-sum(f.size for f in files) // file_bytes))
            tasks += plan[block][1]
        rows = self.read(due)
        starts = self.spark.createDataFrame([(b, *p) for b, p in plan.items()], f"{BLOCK} string, first int, parts int")
        dealt = rows.withColumn(BLOCK, self.key).join(F.broadcast(starts), BLOCK)
        task = F.col("first") + F.pmod(F.xxhash64(*rows.columns), "parts").cast("int")
        self.write(dealt.repartitionById(tasks, task).select(*rows.columns), due, merged=True)
        return sorted(due)
