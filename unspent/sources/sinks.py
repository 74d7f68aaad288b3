"""Writing tables: full rebuilds with descriptions, and partition replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from unspent.sources.checkpoints import ensure_checkpoint_folder


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database where it is missing.

    An in-memory catalog forgets its tables with the session, but their files would stay in the
    warehouse and block the next session's; there the database gets a folder of its own.
    """
    location = ""
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        folder = f"{ensure_checkpoint_folder(spark).rstrip('/')}/unspent/tables/{uuid.uuid4().hex}"
        location = f" LOCATION '{_sql_text(folder)}'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def with_column_docs(df: DataFrame, docs: dict[str, str]) -> DataFrame:
    """Attach column descriptions as field comments (kept by the catalog)."""
    for name, doc in docs.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": doc})
    return df


def write_table(
    df: DataFrame,
    database: str,
    name: str,
    description: str,
    column_docs: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
) -> str:
    """Rebuild ``database.name`` in full from ``df``, with table and column descriptions."""
    spark = df.sparkSession
    ensure_database(spark, database)
    full = f"`{database}`.`{name}`"
    writer = with_column_docs(df, column_docs or {}).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{database}.{name}")
    spark.sql(f"COMMENT ON TABLE {full} IS '{_sql_text(description)}'")
    return f"{database}.{name}"


def replace_partitions(
    df: DataFrame, database: str, name: str, partition_by: tuple[str, ...], description: str
) -> str:
    """Replace only the partitions present in ``df``; create the table on first use."""
    spark = df.sparkSession
    ensure_database(spark, database)
    qualified = f"{database}.{name}"
    if not spark.catalog.tableExists(qualified):
        return write_table(df, database, name, description, partition_by=partition_by)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        columns = spark.table(qualified).columns
        df.select(*columns).write.mode("overwrite").insertInto(qualified)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return qualified
