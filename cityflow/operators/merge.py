"""Upserts of staged rows into a persistent, partitioned current table.

A batch of new pulls is flattened and merged with the rows of the partitions it touches: for each
key the version that wins under the staging order is kept (a newer pull, then the tie rule), so
an older pull never replaces a newer one and merging a batch again changes nothing. Only touched
partitions are rewritten; the new folders are then published in one log append (see
``cityflow.sources.tables``), so readers never see a half-merged table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.operators.latest import latest_by
from cityflow.sources import tables


@dataclass(frozen=True)
class MergeSpec:
    """How one feed's current table is keyed, ordered and partitioned.

    Where the partition does not follow from the key, a newer version may belong to another one:
    such tables set ``moves``, and a merge first looks up where the batch's keys are stored.
    """

    table: str
    columns: Sequence[str]
    keys: Sequence[str]
    ties: Sequence[str]
    schema: StructType
    partition: Callable[[], Column]
    moves: bool = False


def partition_value(spec: MergeSpec) -> Column:
    return F.coalesce(spec.partition().cast("string"), F.lit(tables.NULL_PARTITION))


def current_rows(spark: SparkSession, root: str, spec: MergeSpec, partitions: Sequence[str] | None = None) -> DataFrame:
    """The published current table, or only some of its partitions."""
    manifest = tables.current_manifest(spark, root).get(spec.table, {})
    if partitions is None:
        folders = [p for p in manifest.values() if p]
    else:
        folders = [manifest[p] for p in partitions if manifest.get(p)]
    if not folders:
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(*folders)


def _partitions_holding(spark: SparkSession, root: str, spec: MergeSpec, batch: DataFrame) -> set[str]:
    """Partitions in which keys of the batch are stored now. The table's key columns serve as the
    index: only they and what the partition is made from are read."""
    stored = current_rows(spark, root, spec).select(*spec.keys, partition_value(spec).alias("p"))
    return {r.p for r in stored.join(batch.select(*spec.keys), list(spec.keys), "left_semi").select("p").distinct().collect()}


def merge_batch(
    spark: SparkSession,
    root: str,
    spec: MergeSpec,
    staged: DataFrame,
    derived: Mapping[str, Callable[[SparkSession, DataFrame, DataFrame, DataFrame], dict[str, str]]] | None = None,
) -> list[str]:
    """Merge one batch of staged rows into the current table; returns the touched partitions.

    ``derived`` maps a table name to a function (spark, merged touched partitions, old rows of the
    touched partitions, version folder) -> {partition: folder} that rebuilds that table's affected
    partitions; its folders are published together with the current table's.
    """
    batch = staged.select(*spec.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r.p for r in batch.select(partition_value(spec).alias("p")).distinct().collect()}
        if not touched:
            return []
        if spec.moves:
            touched |= _partitions_holding(spark, root, spec, batch)
        touched = sorted(touched)
        version = tables.new_version()
        old = current_rows(spark, root, spec, touched)
        merged = latest_by(old.unionByName(batch), spec.keys, ties=spec.ties)
        base = f"{root}/{spec.table}/{version}"
        written = tables.write_partitions(merged.withColumn("_p", partition_value(spec)), base, "_p")
        updates = {spec.table: {p: written.get(p, "") for p in touched}}  # one may have lost its last row
        if derived:
            fresh = spark.read.schema(spec.schema).parquet(*written.values())
            for name, build in derived.items():
                updates[name] = build(spark, fresh, old, f"{root}/{name}/{version}")
        tables.publish(spark, root, updates, version=version)
        return touched
    finally:
        batch.unpersist()
