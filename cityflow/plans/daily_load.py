"""The daily operation: load newly landed files, bring the warehouse up to date, check the result.

Everything lives under one lasting root. A run reads only files it has not loaded before, merges
their records into the current staging tables and recomputes the six warehouse tables from those.
At its end one manifest switches all tables at once, so a run that fails leaves readers
on the state before it, and running it again picks up the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cityflow.plans import quality as Q
from cityflow.plans import warehouse as W
from cityflow.sources import landing as L
from cityflow.sources import tables
from cityflow.sources.raw import INCIDENTS_RAW, INCIDENTS_SOURCE, RAW_SCHEMA, TRANSIT_RAW, TRANSIT_SOURCE, WEATHER_RAW, WEATHER_SOURCE
from cityflow.streaming import latest as SL

REJECTS = "landing_rejects"
REPORT = "quality_report"
RAW_TABLES = {TRANSIT_RAW: TRANSIT_SOURCE, WEATHER_RAW: WEATHER_SOURCE, INCIDENTS_RAW: INCIDENTS_SOURCE}
FEEDS = {TRANSIT_RAW: "transit", WEATHER_RAW: "weather", INCIDENTS_RAW: "incidents"}
LOADED_TABLES = [*RAW_TABLES, REJECTS, *W.WAREHOUSE_TABLES]

LOADED_SCHEMA = StructType([*RAW_SCHEMA.fields, *[StructField(c, StringType()) for c in ("path", "feed", "reason")], StructField("length", LongType())])
STATE_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def _state_root(root: str) -> str:
    """Where the merged staging tables and facts are kept between runs."""
    return f"{root}/_current"


def read_loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the last complete run left it: raw envelopes, rejected files, a warehouse table or
    the quality report. A raw or reject table that has no rows yet is empty."""
    if name in RAW_TABLES:
        return tables.read_published(spark, root, name, LOADED_SCHEMA).select(*RAW_SCHEMA.fieldNames())
    if name == REJECTS:
        return tables.read_published(spark, root, name, LOADED_SCHEMA).select(*L.REJECT_COLUMNS)
    schemas = {"fact_transit_performance": SL.TRANSIT_FACT_SCHEMA, "fact_incident_trends": SL.INCIDENT_FACT_SCHEMA}
    if name in schemas:
        return tables.read_published(spark, root, name, schemas[name])
    return spark.read.parquet(*tables.current_manifest(spark, root)[name].values())


def _new_files(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Files of the listing whose path no earlier run has loaded or rejected."""
    manifest = tables.current_manifest(spark, root)
    folders = [f for name in (*RAW_TABLES, REJECTS) for f in manifest.get(name, {}).values() if f]
    if not folders:
        return listing
    return listing.join(spark.read.schema(LOADED_SCHEMA).parquet(*folders).select("path"), "path", "left_anti")


def _sorted_into_tables(listing: DataFrame) -> DataFrame:
    """Each landed file as a row of the raw table of its feed, or of the rejects with the reason."""
    files = L.classify(listing).withColumn("ingested_at", F.col("modification_time"))
    by_source = F.create_map(*[F.lit(x) for name, source in RAW_TABLES.items() for x in (source, name)])
    name = F.when(F.col("reason").isNotNull(), F.lit(REJECTS)).otherwise(by_source[F.col("source")])
    text = F.when(F.col("reason").isNull(), F.col("raw_data")).alias("raw_data")
    known = F.when(name.isNull(), F.raise_error(F.concat(F.lit("file of an unknown feed: "), F.col("path")))).otherwise(name)
    return files.select("ingested_at", "source", text, "path", "feed", "reason", "length", known.alias("table_name"))


def load_run(spark: SparkSession, root: str, listing: DataFrame) -> bool:
    """Load the files of one listing that are new under ``root``; returns whether there were any.

    Every file adds one row: to the raw table of its feed, or to ``landing_rejects``. All tables, the
    quality report included, change together when the run is complete.
    """
    version, state = tables.new_version(), _state_root(root)
    landed = tables.write_partitions(_sorted_into_tables(_new_files(spark, root, listing)), f"{root}/landed/{version}", "table_name")
    if not landed and tables.current_manifest(spark, root):
        return False
    for name, feed in FEEDS.items():
        if name in landed:
            SL.merge_pulls(spark, state, feed, spark.read.schema(RAW_SCHEMA).parquet(landed[name]), facts=True)

    staged = {f"stg_{feed}": SL.current_table(spark, state, feed) for feed in FEEDS.values()}
    facts = {fact: SL.current_fact(spark, state, feed) for fact, feed in (("fact_transit_performance", "transit"), ("fact_incident_trends", "incidents"))}
    models = W.warehouse_models(spark, staged["stg_transit"], staged["stg_weather"], staged["stg_incidents"]) | facts
    updates = {name: {version: folder} for name, folder in landed.items()}  # runs add up
    written = {}
    for name in W.WAREHOUSE_TABLES:
        if name not in facts:
            written[name] = f"{root}/{name}/{version}"
            models[name].write.parquet(written[name])
            models[name] = spark.read.parquet(written[name])
    written[REPORT] = f"{root}/{REPORT}/{version}"
    Q.check_report(models).coalesce(1).write.parquet(written[REPORT])

    kept = tables.current_manifest(spark, state)
    updates |= {name: {None: folder} for name, folder in written.items()} | {name: kept.get(name, {}) for name in facts}
    tables.publish(spark, root, updates, replace=[*written, *facts], version=version)
    return True


def load_by_date(spark: SparkSession, root: str, listing: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """One run per UTC date on which files landed, in order; returns the rows each table then has.

    However the files are spread over runs, and however often one is repeated, the tables end the same.
    """
    day = F.to_date("modification_time")
    found = sorted(r.d for r in listing.select(day.alias("d")).distinct().collect()) if dates is None else dates
    for date in found:
        load_run(spark, root, listing.where(day == F.lit(date)))
    if not tables.current_manifest(spark, root):
        load_run(spark, root, listing)  # nothing has landed yet: empty tables and the calendar
    return table_state(spark, root)


def table_state(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the raw, reject and warehouse tables."""
    counts = [(name, read_loaded(spark, root, name).count()) for name in LOADED_TABLES]
    return spark.createDataFrame(counts, STATE_SCHEMA)
