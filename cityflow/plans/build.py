"""Full warehouse rebuild: stage each feed once, then replace the six warehouse tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cityflow.plans import staging as S
from cityflow.plans import warehouse as W
from cityflow.sources import tables
from cityflow.streaming.latest import INCIDENT_SCHEMA, TRANSIT_SCHEMA, WEATHER_SCHEMA

STAGING_SCHEMAS = {"stg_transit": TRANSIT_SCHEMA, "stg_weather": WEATHER_SCHEMA, "stg_incidents": INCIDENT_SCHEMA}
RESULT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Expose frames by name for downstream models and ad hoc ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def stage_feeds(
    spark: SparkSession, transit_raw: DataFrame, weather_raw: DataFrame, incidents_raw: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Stage the three feeds once, as published tables under ``root``, and read them back by name.

    Writing the staging tables cuts the lineage: the six models read the staged rows instead of
    parsing the payloads again per model.
    """
    tables.publish_tables(
        spark,
        root,
        {
            "stg_transit": S.stg_transit(transit_raw),
            "stg_weather": S.stg_weather(weather_raw),
            "stg_incidents": S.stg_incidents(incidents_raw),
        },
    )
    staged = {name: tables.read_published(spark, root, name, schema) for name, schema in STAGING_SCHEMAS.items()}
    publish_views(staged)
    return staged


def build_warehouse(
    spark: SparkSession, transit_raw: DataFrame, weather_raw: DataFrame, incidents_raw: DataFrame, root: str
) -> DataFrame:
    """Rebuild dim_date, dim_route, dim_stop, dim_neighborhood and both facts under ``root``.

    All six tables are written to new folders and published in one log append, so a failed run
    leaves the previous tables current. Returns one row per written table with its row count.
    """
    staged = stage_feeds(spark, transit_raw, weather_raw, incidents_raw, root)
    models = W.warehouse_models(spark, staged["stg_transit"], staged["stg_weather"], staged["stg_incidents"])
    counts = tables.publish_tables(spark, root, {name: models[name] for name in W.WAREHOUSE_TABLES})
    return spark.createDataFrame([(name, counts[name]) for name in W.WAREHOUSE_TABLES], RESULT_SCHEMA)


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published warehouse table."""
    folder = tables.current_manifest(spark, root)[name][None]
    return spark.read.parquet(folder)
