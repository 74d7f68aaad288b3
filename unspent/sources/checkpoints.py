"""The session's checkpoint folder, and results of one step stored there for the next."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors must share.

    Only a session that runs in a single process may go without the setting; it gets a
    temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to the checkpoint folder.

    The shuffle files that led to it go at once: nothing needs them again, and large steps
    after each other would fill the executors' disks.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_folder(spark)}/{name}-{uuid4().hex}"
    before = spark.conf.get(CLEAN)
    spark.conf.set(CLEAN, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEAN, before)
    return spark.read.schema(df.schema).parquet(folder)
