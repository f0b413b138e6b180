"""Raw envelope tables: one row per stored API response."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

# The envelope shared by all three feeds. Every field is required when appending.
RAW_SCHEMA = StructType(
    [
        StructField("ingested_at", TimestampType()),
        StructField("source", StringType()),
        StructField("raw_data", StringType()),
    ]
)

# Feed tags stored in the envelope's ``source`` column.
TRANSIT_SOURCE = "511_transit"
WEATHER_SOURCE = "open_meteo"
INCIDENTS_SOURCE = "sf_311"

TRANSIT_RAW = "transit_raw"
WEATHER_RAW = "weather_raw"
INCIDENTS_RAW = "incidents_raw"
LANDED_FILES = "landed_files"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on whatever file system it names."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    if not is_folder(spark, path):
        return False
    fs, hpath = _file_system(spark, path)
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(hpath))


def read_raw(
    spark: SparkSession,
    path: str,
    since: dt.date | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Scan a raw envelope table with the fixed envelope schema.

    Works for a single file, a folder of files and one feed's table partitioned by ingest date (as
    written by ``append_raw``).
    ``since`` and ``until`` keep envelopes ingested on those UTC dates, inclusive; on a
    partitioned table they prune ingest-date partitions instead of scanning them.
    """
    if since is None and until is None:
        return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_SCHEMA.fieldNames())
    if _is_partitioned(spark, path):
        df = spark.read.schema(StructType([*RAW_SCHEMA.fields, StructField("ingest_date", DateType())])).parquet(path)
        day = F.col("ingest_date")
    else:
        df = spark.read.schema(RAW_SCHEMA).parquet(path)
        day = F.to_date("ingested_at")
    if since is not None:
        df = df.where(day >= F.lit(since))
    if until is not None:
        df = df.where(day <= F.lit(until))
    return df.select(*RAW_SCHEMA.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name in (TRANSIT_RAW, WEATHER_RAW, INCIDENTS_RAW):
        return read_raw(spark, table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def spread_payloads(raw: DataFrame) -> DataFrame:
    """Deal payload rows to all cores before they are parsed, where a scan has fewer splits.

    A small table of large payloads sits in few files and row groups, so its parsing would leave
    cores idle. Tables with enough splits are read where they are. Rows do not change.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(2 * cores) if raw.rdd.getNumPartitions() < cores else raw


def payload_digest(raw: str = "raw_data") -> F.Column:
    """Lower-case hex SHA-256 of the payload's UTF-8 bytes, as reported to users."""
    return F.sha2(F.col(raw).cast("binary"), 256)


def payload_key(raw: str = "raw_data") -> F.Column:
    """The payload's SHA-256 as 32 raw bytes: an exact identity that travels with shuffled rows
    at half the size of its hex text."""
    return F.unhex(payload_digest(raw))
