"""Schema drift: every field that stored payloads carry, found without knowing any in advance.

Payloads are walked level by level as Variant values. A level's objects and arrays are replaced by
what they hold, so each payload is parsed once, whatever its fields. What leaves a task is one row
per payload, path and kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.session import stage_once
from cityflow.sources.raw import payload_key, spread_payloads

LEVELS = 10  # levels walked in one pass; payloads nested deeper take further passes
ENVELOPE = ["source", "ingested_at", "payload_sha256"]
REPORT_COLUMNS = ["source", "path", "kind", "payload_count", "missing_count", "first_seen_at", "last_seen_at"]


def _kind(held: Column, value: Column) -> Column:
    """Kind of a JSON value, given what it holds if it is a container."""
    name = J.kind(value)
    scalar = F.when(F.is_variant_null(value), "null").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").otherwise("number")
    return F.when(held.isNull(), scalar).when(F.try_variant_get(value, "$", "array<variant>").isNull(), "object").otherwise("array")


def _level(rows: DataFrame) -> DataFrame:
    """One level further down: each open value becomes a row with its kind and one per member."""
    held = rows.select(*ENVELOPE, "path", "kind", "value", J.members("value").alias("held"))
    kind = F.when(F.col("value").isNull(), F.col("kind")).otherwise(_kind(F.col("held"), F.col("value")))
    itself = F.array(F.struct(F.col("path").alias("path"), kind.alias("kind"), F.lit(None).cast("variant").alias("value")))
    below = F.transform("held", lambda m: F.struct(F.concat("path", m.step).alias("path"), F.lit(None).cast("string").alias("kind"), m.value.alias("value")))
    return held.select(*ENVELOPE, F.explode_outer(F.when(F.col("held").isNull(), itself).otherwise(F.concat(itself, below))).alias("found")).select(*ENVELOPE, "found.*")


def payload_fields(raw: DataFrame) -> DataFrame:
    """(source, ingested_at, payload_sha256, path, kind): the fields of each distinct envelope.

    A path starts at '$'; each step adds '.' and a key or '[]'. Nesting may be as deep as the JSON
    parser reads. A payload that cannot be parsed gives one row with the path '$' and no kind.
    """
    rows = spread_payloads(raw).select("source", "ingested_at", payload_key().alias("payload_sha256"), F.lit("$").alias("path"), J.parse("raw_data").alias("value"))
    rows = rows.select(*ENVELOPE, "path", F.when(F.col("value").isNull(), "").alias("kind"), "value")
    parts = []
    while True:
        for _ in range(LEVELS):
            rows = _level(rows)
        found = stage_once(rows.select(*ENVELOPE, "path", "kind").distinct(), "fields")
        parts.append(found.where(F.col("kind").isNotNull()))
        if found.where(F.col("kind").isNull()).isEmpty():
            break
        rows = stage_once(rows.where(F.col("kind").isNull()), "deeper")  # only values nested deeper
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part).distinct()
    return out


def schema_drift_report(raw: DataFrame) -> DataFrame:
    """Per feed, path and kind: how many envelopes hold such a value, how many do not, and when it
    was first and last seen.

    A field that was added has a late first sighting, one that vanished an early last one; a renamed
    field shows as both and a changed kind as two rows of one path.
    """
    fields = payload_fields(raw)
    seen = fields.groupBy("source", "path", "kind").agg(F.count("*").alias("payload_count"), F.min("ingested_at").alias("first_seen_at"), F.max("ingested_at").alias("last_seen_at"))
    total = fields.where(F.col("path") == "$").groupBy("source").agg(F.count("*").alias("total"))  # each envelope has one root
    report = seen.where(F.col("kind") != "").join(total, "source")
    return report.withColumn("missing_count", F.col("total") - F.col("payload_count")).select(*REPORT_COLUMNS)
