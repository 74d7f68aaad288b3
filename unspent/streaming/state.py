"""Committed state for incremental and streaming jobs.

A ``StateStore`` keeps a few tables that change together (payments, lessons,
usage ...).  A step writes only its own changes, each to a fresh folder, and then
one commit record: the folders of every table and the step's marker (a load
watermark or a micro-batch id).  A step that stops before its commit record is
written leaves the previous state in force, so rerunning it gives the same result
as one clean run; readers follow the latest commit.  Folders of unfinished steps
are never read.

Once a table has ``FOLDERS`` of changes, they are combined into one.  So commit
records stay small, and a table is rewritten once in that many steps.

``tidy`` deletes the folders that a run wrote and that later steps replaced.

All paths live under a folder on the cluster's shared file system, by default
below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unspent.sources.checkpoints import ensure_checkpoint_folder


#: Folders of changes that a table may have before they are combined.
FOLDERS = 16


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the session's checkpoint folder."""
    return f"{ensure_checkpoint_folder(spark).rstrip('/')}/unspent/{job}/{uuid.uuid4().hex}"


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _steps(self) -> list[int]:
        """Numbers of the commit folders, newest first (a stopped step may leave an empty one)."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._commits)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        return sorted((int(f.getPath().getName()) for f in fs.listStatus(folder)), reverse=True)

    def last_commit(self) -> dict | None:
        """The newest commit record, or None before the first commit."""
        for step in self._steps():
            rows = self.spark.read.text(f"{self._commits}/{step:012d}").collect()
            if rows:
                return json.loads(rows[0].value)
        return None

    def folders(self, name: str) -> list[str]:
        commit = self.last_commit()
        return commit["tables"].get(name, []) if commit else []

    def table(self, name: str) -> DataFrame | None:
        """All committed changes of a table, or None before the first."""
        folders = self.folders(name)
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, df: DataFrame, name: str, by: str | None = None) -> str:
        """Write ``df`` to a fresh folder (not yet part of any commit); returns its path.

        ``by`` names a column whose values get folders of their own.
        """
        path = f"{self.root}/data/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, partitionBy=by)
        self._written.add(path)
        return path

    def tidy(self) -> None:
        """Delete folders that this object wrote and the newest commit doesn't name.

        Call it between steps: tables read before the newest commit may need such folders.
        """
        named = json.dumps((self.last_commit() or {}).get("tables", {}))
        jvm = self.spark.sparkContext._jvm
        for path in sorted(p for p in self._written if p not in named):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.discard(path)

    def extended(
        self, name: str, changes: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> list[str]:
        """Write ``changes``; returns the table's folders with them, for ``commit``.

        ``combine`` drops the rows of a table that later changes have replaced.
        """
        folders = [*self.folders(name), self.write(changes, name)]
        if len(folders) <= FOLDERS:
            return folders
        rows = self.spark.read.parquet(*folders)
        return [self.write(combine(rows) if combine else rows, name)]

    def commit(self, tables: dict[str, list[str] | dict], marker: dict) -> dict:
        """Record the folders (or, of a divided table, the divisions) of changed tables and the step's marker."""
        last = self.last_commit()
        step = max(self._steps(), default=0) + 1
        record = {"seq": step, "tables": {**(last["tables"] if last else {}), **tables}, **marker}
        # One small text file per commit; a step that never gets here leaves
        # no record, so its folders are never read.
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{self._commits}/{record['seq']:012d}")
        return record


def newer_than(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with low < column <= high (low None means no lower bound)."""
    cond = F.col(column) <= F.lit(high)
    if low is not None:
        cond = cond & (F.col(column) > F.lit(low))
    return df.where(cond)
