"""Data-quality checks: column assertions over models and shape checks over stored payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.plans import warehouse as W
from cityflow.session import stage_once
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE, spread_payloads

# The project's column assertions: model -> columns that must not be NULL.
NOT_NULL_RULES = {
    "stg_weather": ["recorded_at", "temperature_c"],
    "stg_transit": ["trip_id", "route_id", "stop_id"],
    "stg_incidents": ["service_request_id", "requested_datetime", "status"],
    "dim_date": ["date_hour"],
    "dim_route": ["route_id"],
    "dim_stop": ["stop_id"],
    "dim_neighborhood": ["neighborhood"],
    "fact_transit_performance": ["date_hour", "route_id"],
    "fact_incident_trends": ["date", "neighborhood", "service_name"],
}

# The project's column assertions: model -> columns whose non-NULL values must be unique.
UNIQUE_RULES = {
    "stg_incidents": ["service_request_id"],
    "dim_date": ["date_hour"],
    "dim_route": ["route_id"],
    "dim_stop": ["stop_id"],
    "dim_neighborhood": ["neighborhood"],
}

REPORT_COLUMNS = ["model", "column_name", "rule", "failures", "passed"]


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Failing rows of a not-null assertion."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of a unique assertion, with how often each occurs."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def _not_null_counts(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All not-null assertions of one model in a single aggregation pass, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)").select(
        F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("rule"), "failures"
    )


def _unique_count(model: str, df: DataFrame, column: str) -> DataFrame:
    repeated = unique_failures(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return repeated.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"), "failures"
    )


def check_report(
    models: Mapping[str, DataFrame],
    not_null: Mapping[str, Sequence[str]] = NOT_NULL_RULES,
    unique: Mapping[str, Sequence[str]] = UNIQUE_RULES,
) -> DataFrame:
    """Evaluate the assertions as one suite: one row per (model, column, rule) with its failures."""
    parts = [_not_null_counts(m, models[m], cols) for m, cols in not_null.items()]
    parts += [_unique_count(m, models[m], c) for m, cols in unique.items() for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("failures", F.col("failures").cast("bigint"))
    return out.select(*REPORT_COLUMNS[:-1], (F.col("failures") == 0).alias("passed"))


def _stage_checked(model: str, df: DataFrame) -> tuple[DataFrame, list[tuple[str, str, str, int]]]:
    """Write a model's rows once, counting the NULLs of its not-null columns on the way."""
    seen = Observation()
    columns = NOT_NULL_RULES[model]
    staged = stage_once(df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), model)
    return staged, [(model, c, "not_null", seen.get[c]) for c in columns]


def build_and_check(transit: DataFrame, weather: DataFrame, incidents: DataFrame) -> DataFrame:
    """The report of ``check_report`` over the staging models and the warehouse built from them.

    The not-null rules of the large staging models are counted while these are written, so they
    cost no pass of their own.
    """
    staged, found = {}, []
    for name, df in (("stg_transit", transit), ("stg_weather", weather), ("stg_incidents", incidents)):
        staged[name], counts = _stage_checked(name, df)
        found += counts
    spark = transit.sparkSession
    models = W.warehouse_models(spark, staged["stg_transit"], staged["stg_weather"], staged["stg_incidents"])
    report = check_report(models, {m: c for m, c in NOT_NULL_RULES.items() if m not in staged})
    counted = spark.createDataFrame(found, "model string, column_name string, rule string, failures bigint")
    return counted.select("*", (F.col("failures") == 0).alias("passed")).unionByName(report)


# Payload shape rules per feed tag: (path, required kind) pairs the staging models rely on.
PAYLOAD_SHAPES = {
    WEATHER_SOURCE: [("$.current_weather", "OBJECT"), ("$.hourly", "OBJECT")],
    TRANSIT_SOURCE: [("$.Entities", "ARRAY")],
    INCIDENTS_SOURCE: [("$", "ARRAY")],
}


def payload_problems(raw: DataFrame, shapes: Sequence[tuple[str, str]]) -> DataFrame:
    """Shape failures of each envelope: 'missing' when the key is absent, 'wrong_kind' otherwise.

    Each payload is parsed once; only the container kinds at the checked paths leave the parse.
    """
    parsed = spread_payloads(raw).select("ingested_at", "source", J.parse("raw_data").alias("_v"))
    kinds = parsed.select(
        "ingested_at", "source", *[J.kind(J.node("_v", path)).alias(f"_k{i}") for i, (path, _) in enumerate(shapes)]
    )
    checks = []
    for i, (path, want) in enumerate(shapes):
        k = F.col(f"_k{i}")
        problem = F.when(k.isNull(), F.lit("missing")).when(~k.startswith(want), F.lit("wrong_kind"))
        checks.append(F.struct(F.lit(path).alias("path"), problem.alias("problem")))
    rows = kinds.select("ingested_at", "source", F.explode(F.array(*checks)).alias("_check"))
    rows = rows.select("ingested_at", "source", "_check.path", "_check.problem")
    return rows.where(F.col("problem").isNotNull())


def payload_shape_checks(raws: Mapping[str, DataFrame], shapes: Mapping[str, Sequence[tuple[str, str]]] = PAYLOAD_SHAPES) -> DataFrame:
    """Stored payloads lacking the keys or container kinds the staging models rely on.

    ``raws`` maps a feed tag to its raw table; each table is checked against its feed's shapes.
    """
    parts = [payload_problems(df, shapes[tag]) for tag, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["ingested_at", "source", "path", "problem"])
