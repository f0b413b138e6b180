"""Quality alerts as pulls arrive: missing values, and request ids that came before.

Three small tables grow under one root, each batch in a partition of its own that a replay
overwrites: the missing values per envelope, the request ids seen, and the ids found repeated. A
batch compares its ids with the stored rows of the same ids. A late older pull can turn ids of pulls
already stored into repeats; these are named then. So the alerts do not depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.plans import staging as S
from cityflow.plans.quality import NOT_NULL_RULES
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE, is_folder

RECORDS = {
    "stg_weather": (WEATHER_SOURCE, S.flatten_weather),
    "stg_transit": (TRANSIT_SOURCE, S.flatten_transit),
    "stg_incidents": (INCIDENTS_SOURCE, S.flatten_incidents),
}
POSITIONS = {"stg_weather": ["hour_pos"], "stg_transit": ["entity_pos", "update_pos"], "stg_incidents": ["record_pos"]}
REQUEST_ID = "service_request_id"
ENVELOPE = ["ingested_at", "payload_sha256"]

MISSING = "model string, column_name string, ingested_at timestamp, payload_sha256 binary, failures bigint"
SEEN = f"{REQUEST_ID} string, ingested_at timestamp, payload_sha256 binary, records bigint"
REPEATED = f"{REQUEST_ID} string, ingested_at timestamp"


def _stored(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows that batches have written to a table, or only those of earlier batches."""
    if not is_folder(spark, f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{root}/{table}")
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def _missing_values(model: str, records: DataFrame) -> DataFrame:
    columns = NOT_NULL_RULES[model]
    incomplete = records.where(" or ".join(f"{c} is null" for c in columns))
    # an envelope that a batch holds twice is flattened twice; its records count once
    incomplete = incomplete.dropDuplicates([*ENVELOPE, *POSITIONS[model]])
    counted = incomplete.groupBy(*ENVELOPE).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]))
    return counted.select(F.lit(model).alias("model"), *ENVELOPE, each.alias("c")).select("model", "c.column_name", *ENVELOPE, "c.failures").where("failures > 0")


def _repeats(seen: DataFrame) -> DataFrame:
    """(id, pull) of ids that stand in several records of the pull or also in an earlier one."""
    pulls = seen.distinct().groupBy(REQUEST_ID, "ingested_at").agg(F.sum("records").alias("records"))
    first = F.min("ingested_at").over(Window.partitionBy(REQUEST_ID))
    return pulls.withColumn("first", first).where((F.col("records") > 1) | (F.col("ingested_at") > F.col("first"))).select(REQUEST_ID, "ingested_at")


def check_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write the alerts of one batch of raw envelopes under its batch id."""
    spark = batch.sparkSession
    write = lambda df, table: df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")
    records = {model: flatten(batch.where(F.col("source") == source), history=True, keyless=True) for model, (source, flatten) in RECORDS.items()}
    missing = [_missing_values(model, rows) for model, rows in records.items()]
    write(missing[0].unionByName(missing[1]).unionByName(missing[2]), "missing")

    ids = records["stg_incidents"].where(F.col(REQUEST_ID).isNotNull())
    ids = ids.select(REQUEST_ID, *ENVELOPE, *POSITIONS["stg_incidents"]).distinct().groupBy(REQUEST_ID, *ENVELOPE).agg(F.count("*").alias("records"))
    write(ids, "seen")
    new = spark.read.schema(SEEN).parquet(f"{root}/seen/batch={batch_id}")
    before = _stored(spark, root, "seen", SEEN, batch_id).join(new.select(REQUEST_ID).distinct(), REQUEST_ID, "left_semi")
    write(_repeats(before.unionByName(new)).exceptAll(_repeats(before)), "repeated")


def stream_alerts(raw_streams: Sequence[DataFrame], root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that checks each arriving pull; ``alerts`` and ``repeated_ids`` read what it found."""
    union = raw_streams[0]
    for stream in raw_streams[1:]:
        union = union.unionByName(stream)
    writer = union.writeStream.foreachBatch(lambda batch, batch_id: check_batch(batch, root, batch_id)).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    """(service_request_id, ingested_at): each id found repeated, with the pull it is repeated in."""
    return _stored(spark, root, "repeated", REPEATED)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Failures per model, column, rule and pull found so far; pulls without failures give no row."""
    key = ["model", "column_name", "rule", "ingested_at"]
    missing = _stored(spark, root, "missing", MISSING).distinct().withColumn("rule", F.lit("not_null")).groupBy(*key).agg(F.sum("failures").alias("failures"))
    repeated = repeated_ids(spark, root).groupBy("ingested_at").agg(F.count("*").alias("failures"))
    named = repeated.select(F.lit("stg_incidents").alias("model"), F.lit(REQUEST_ID).alias("column_name"), F.lit("unique").alias("rule"), "ingested_at", "failures")
    return missing.unionByName(named)
