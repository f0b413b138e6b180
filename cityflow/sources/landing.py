"""Landing saved response files as raw envelopes.

A landing folder holds one file per API response, under ``landing/<feed>/dt=<date>/<name>.json``.
Files are read as a binary listing (``binaryFile`` format: path, modification time, length,
content), decoded, validated, tagged with their feed and appended to one raw table per feed.
Every file ends in exactly one of two outputs: accepted envelopes or rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE, spread_payloads

# Feed folder name -> envelope source tag.
FEED_SOURCES = {
    "weather": WEATHER_SOURCE,
    "transit": TRANSIT_SOURCE,
    "incidents": INCIDENTS_SOURCE,
}

LISTING_COLUMNS = ["path", "modification_time", "length", "content"]
ENVELOPE_COLUMNS = ["path", "source", "ingested_at", "raw_data"]
REJECT_COLUMNS = ["path", "feed", "reason", "length"]

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_BLANK = r"^[ \t\n\r]*$"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Binary listing of every saved response file under ``folder`` (recursively)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def stream_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming binary listing of files as they land under ``folder``; each path is read once."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def feed_of(path: Column) -> Column:
    """The folder after ``landing/`` in a file path."""
    return F.regexp_extract(path, r"landing/([^/]+)/", 1)


def source_of(feed: Column) -> Column:
    mapping = F.create_map(*[x for k, v in FEED_SOURCES.items() for x in (F.lit(k), F.lit(v))])
    return mapping[feed]


def decode(content: Column) -> Column:
    """UTF-8 text of the bytes without one leading byte-order mark; NULL when not valid UTF-8."""
    text = F.when(F.is_valid_utf8(content), content.cast("string"))
    return F.regexp_replace(text, "^\ufeff", "")


def is_single_json_value(text: Column) -> Column:
    """Exactly one JSON value with at most white space around it (trailing text, NaN rejected)."""
    parses = F.try_parse_json(text).isNotNull()
    # Parsers stop at the first closing bracket. Put before a mark of its own in one array, a single
    # value is followed by exactly that mark.
    mark = F.sha2(text.cast("binary"), 256)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    alone = (F.size(pair) == 2) & F.try_variant_get(F.get(pair, F.lit(1)), "$", "string").eqNullSafe(mark)
    return parses & F.coalesce(alone, F.lit(False))


def classify(listing: DataFrame) -> DataFrame:
    """Decode and validate each landed file; adds ``feed``, ``source``, ``raw_data`` and ``reason``.

    ``reason`` is NULL for accepted files, else 'invalid_utf8', 'empty' or 'invalid_json'.
    """
    text = decode(F.col("content"))
    reason = (
        F.when(~F.is_valid_utf8("content"), F.lit("invalid_utf8"))
        .when(F.col("raw_data").rlike(_JSON_BLANK), F.lit("empty"))
        .when(~is_single_json_value(F.col("raw_data")), F.lit("invalid_json"))
    )
    df = spread_payloads(listing).select(*LISTING_COLUMNS, text.alias("raw_data"), feed_of(F.col("path")).alias("feed"))
    return df.select("*", reason.alias("reason"), source_of(F.col("feed")).alias("source"))


def accepted_envelopes(classified: DataFrame) -> DataFrame:
    """Accepted files as envelopes: path, feed tag, ingest time (file landing time), text as stored."""
    ok = classified.where(F.col("reason").isNull()).withColumn("ingested_at", F.col("modification_time"))
    return ok.select(*ENVELOPE_COLUMNS)


def rejected_files(classified: DataFrame) -> DataFrame:
    """Files that cannot be stored, with the reason and the file's byte length."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def require_envelope_fields(envelopes: DataFrame) -> DataFrame:
    """Fail the job (before anything is committed) if any envelope field is NULL."""
    bad = F.col("ingested_at").isNull() | F.col("source").isNull() | F.col("raw_data").isNull()
    message = F.concat(F.lit("envelope with a NULL field: "), F.coalesce(F.col("path"), F.lit("?")))
    return envelopes.where(F.when(bad, F.raise_error(message)).isNull())


def append_raw(envelopes: DataFrame, root: str) -> None:
    """Append envelopes to one raw table per feed, ``root/feed=<source>``, partitioned by ingest date."""
    by_feed_and_date(require_envelope_fields(envelopes)).write.mode("append").partitionBy("feed", "ingest_date").parquet(root)


def by_feed_and_date(envelopes: DataFrame) -> DataFrame:
    """Envelopes with the columns that raw tables are partitioned by; ``source`` stays in the rows."""
    return envelopes.select("ingested_at", "source", "raw_data", "path", F.col("source").alias("feed"), F.to_date("ingested_at").alias("ingest_date"))


def landing_duplicate_files(listing: DataFrame) -> DataFrame:
    """Distinct file contents held by two or more files, such as re-saved retries.

    Grouped on the content's SHA-256, computed map-side, so the shuffle carries digests, not bytes.
    """
    digested = listing.select(
        F.sha2("content", 256).alias("content_sha256"), "path", "modification_time", "length"
    )
    grouped = digested.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"),
        F.max("length").alias("length"),
    )
    return grouped.where(F.col("file_count") >= 2).select(
        "content_sha256", "file_count", "paths", "first_modified", "last_modified", "length"
    )
