"""Published Parquet tables: readers see a complete version or the previous one, never a half write.

Plain Parquet has no transactions, so each table is written copy-on-write into a new data folder
and then published by writing a small manifest for the new version: the folders that make up
every table. Readers take the newest manifest whose write committed (it has Spark's ``_SUCCESS``
marker), so a write that fails before its manifest leaves the previous version current. Tables
can be partitioned: a publish may replace only some partitions and keep the folders of the
others, so an update rewrites only what it touches. Readers list manifest names and read only
the newest one, so reads do not slow down as versions accumulate.

Layout under a root::

    <root>/_log/v=<version>/part-*.parquet            table, partition, path (all tables)
    <root>/<table>/<version>/<partition>/part-*.parquet

Only one writer per root is supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOG_SCHEMA = StructType(
    [
        StructField("version", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("partition", StringType(), True),
        StructField("path", StringType(), False),
    ]
)

# Partition value used for rows whose partition key is NULL.
NULL_PARTITION = "__null__"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _log_path(root: str) -> str:
    return f"{root}/_log"


def _newest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version id whose manifest write committed, or None."""
    for name in sorted(_child_folders(spark, _log_path(root), "v="), reverse=True):
        marker, fs = _fs(spark, f"{_log_path(root)}/{name}/_SUCCESS")
        if fs.exists(marker):
            return name[2:]
    return None


def current_manifest(spark: SparkSession, root: str) -> dict[str, dict[str | None, str]]:
    """table -> {partition: folder} of the newest published version.

    A manifest holds one row per partition folder of each table, so it is small enough to fetch
    to the driver to list the folders to read.
    """
    version = _newest_version(spark, root)
    if version is None:
        return {}
    rows = spark.read.schema(LOG_SCHEMA).parquet(f"{_log_path(root)}/v={version}").collect()
    out: dict[str, dict[str | None, str]] = {}
    for r in rows:
        out.setdefault(r.table_name, {})[r.partition] = r.path
    return out


def read_published(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The current version of ``table``; an empty frame with ``schema`` if never published."""
    folders = [p for p in current_manifest(spark, root).get(table, {}).values() if p]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (empty if ``path`` is absent)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def write_partitions(df: DataFrame, base: str, partition_col: str) -> dict[str, str]:
    """Write ``df`` into ``base/p=<value>`` folders, one per distinct ``partition_col`` value.

    Returns {partition value: folder} for the folders written (listed from storage, not
    computed with another pass over the data). The partition column itself is not stored.

    Rows are rebalanced on the partition value first, so each partition gets files of the
    advisory size instead of one small file from every task; adaptive execution splits a
    partition that holds much more data than the others across several files.
    """
    keyed = df.withColumn("p", F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION)))
    if partition_col != "p":
        keyed = keyed.drop(partition_col)
    keyed.hint("rebalance", "p").write.mode("overwrite").partitionBy("p").parquet(base)
    names = _child_folders(df.sparkSession, base, "p=")
    return {n[2:]: f"{base}/{n}" for n in names}


def publish(
    spark: SparkSession,
    root: str,
    updates: Mapping[str, Mapping[str | None, str]],
    replace: Iterable[str] = (),
    version: str | None = None,
) -> str:
    """Publish new folders for some tables in one manifest (all tables switch together).

    ``updates`` maps a table to {partition: folder}; partitions not named keep their current folder
    unless the table is listed in ``replace``, in which case only the named folders remain. Tables
    not named keep their current folders.
    """
    version = version or new_version()
    manifest = current_manifest(spark, root)
    replace = set(replace)
    for table, parts in updates.items():
        merged = {} if table in replace else dict(manifest.get(table, {}))
        merged.update(parts)
        manifest[table] = merged or {None: ""}
    rows = [(version, t, p, path) for t, parts in manifest.items() for p, path in parts.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{_log_path(root)}/v={version}")
    return version


def publish_tables(spark: SparkSession, root: str, frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Replace whole tables: write each frame to a new folder, then publish them all together.

    Returns the number of rows written per table, counted from the written files.
    """
    version = new_version()
    folders = {}
    for name, df in frames.items():
        folder = f"{root}/{name}/{version}"
        df.write.mode("overwrite").parquet(folder)
        folders[name] = {None: folder}
    publish(spark, root, folders, replace=frames.keys(), version=version)
    return {name: spark.read.parquet(f[None]).count() for name, f in folders.items()}
