"""Declared schemas and readers for the raw tables.

Every raw table is read with an explicit schema: no inference, so a changed
extract fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unspent.sources.csv_records import csv_records

HOURS = T.DecimalType(12, 2)
PRICE = T.DecimalType(12, 4)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("join_ts", T.TimestampType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("first_subject", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("payment_ts", T.TimestampType()),
        T.StructField("hours", T.LongType()),
        T.StructField("price_per_hour_usd", PRICE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LESSONS = T.StructType(
    [
        T.StructField("lesson_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("booking_ts", T.TimestampType()),
        T.StructField("hours_booked", HOURS),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PAYMENT_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "students": STUDENTS,
    "payments": PAYMENTS,
    "lessons": LESSONS,
    "payment_csv_lines": PAYMENT_CSV_LINES,
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every date in the model is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read raw table ``name`` (``<name>.parquet`` or ``<name>.csv``, file or folder).

    With no ``fmt`` the CSV extract is read where the folder holds one and no Parquet table.
    """
    parquet, csv = (os.path.join(data_dir, f"{name}.{kind}") for kind in ("parquet", "csv"))
    if fmt == "csv" or (fmt is None and not _status(spark, parquet) and _status(spark, csv)):
        return read_raw_csv(spark, csv, name)
    return spark.read.schema(SCHEMAS[name]).parquet(parquet)


# Extracts quote text as RFC 4180 does.  An empty field is NULL and a quoted empty one is empty
# text: the reader tells them apart only if NULL has a spelling that no field has.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0NULL\0",
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]",
}
# Load time of rows from an extract without one: each row there is current.
ALWAYS_CURRENT = "1970-01-01 00:00:00"


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV extract of raw table ``name`` with its declared types.

    Values go to columns by header name.  A missing column raises (``loaded_at`` may be left
    out, when the extract holds current rows only), and a value that does not parse fails the
    read.  Files of one extract must share one header.  Files larger than a task's share
    (``spark.sql.files.maxPartitionBytes``) are read by many tasks, and their records stored.
    """
    declared = SCHEMAS[name]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [c for c in declared.fieldNames() if c not in header and c != "loaded_at"]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {f.name: f.dataType for f in declared.fields}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    if _largest_file(spark, path) > _task_bytes(spark):
        options = {k: str(v) for k, v in CSV_OPTIONS.items() if k not in ("header", "enforceSchema")}
        rows = csv_records(spark, path).select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")
    else:
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if "loaded_at" in types and "loaded_at" not in header:
        rows = rows.withColumn("loaded_at", F.lit(ALWAYS_CURRENT).cast("timestamp"))
    return rows.select(*declared.fieldNames())


class RawTables:
    """The raw tables of one folder, read lazily with declared schemas.

    ``fmt`` is "parquet", "csv" for headered CSV extracts, or None for whichever is there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    @property
    def students(self) -> DataFrame:
        return self._read("students")

    @property
    def payments(self) -> DataFrame:
        return self._read("payments")

    @property
    def lessons(self) -> DataFrame:
        return self._read("lessons")

    @property
    def payment_csv_lines(self) -> DataFrame:
        return self._read("payment_csv_lines")


def _status(spark: SparkSession, path: str):
    """The file system's entry of ``path``, or None where there is none."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def _largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path`` or directly below it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((f.getLen() for f in fs.listStatus(hpath)), default=0)


def _task_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` as a number."""
    text = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text)


def read_raw_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of raw table ``name`` as they land, with its declared schema.

    A table stored as a folder streams its part files; a table stored as one
    file streams that file from ``data_dir``.
    """
    use_utc(spark)
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
