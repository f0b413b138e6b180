"""Entry points: one function per model or report, each taking (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet`` (``transit_raw``,
``weather_raw``, ``incidents_raw``, ``landed_files``). Each entry point applies the session
settings the models need, reads only the tables it uses and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.plans import ad_hoc as AH
from cityflow.plans import arrivals as AR
from cityflow.plans import build as B
from cityflow.plans import changes as C
from cityflow.plans import daily_load as DL
from cityflow.plans import drift as D
from cityflow.plans import feed_reports as FR
from cityflow.plans import incident_reports as IR
from cityflow.plans import quality as Q
from cityflow.plans import staging as S
from cityflow.plans import transit_reports as TR
from cityflow.plans import warehouse as W
from cityflow.plans import weather_reports as WR
from cityflow.session import configure, new_run_folder
from cityflow.sources import landing as L
from cityflow.sources.raw import (
    INCIDENTS_RAW,
    INCIDENTS_SOURCE,
    LANDED_FILES,
    TRANSIT_RAW,
    TRANSIT_SOURCE,
    WEATHER_RAW,
    WEATHER_SOURCE,
    is_folder,
    read_table,
    table_path,
)
from cityflow.streaming import alerts as SA
from cityflow.streaming import checks as SC
from cityflow.streaming import ingest as SI
from cityflow.streaming import latest as SL


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def _transit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stg_transit(_raw(spark, data_dir, TRANSIT_RAW))


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stg_weather(_raw(spark, data_dir, WEATHER_RAW))


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stg_incidents(_raw(spark, data_dir, INCIDENTS_RAW))


# ------------------------------------------------------------------ staging


def stg_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transit stop updates: one row per trip, stop and report time, newest pull wins."""
    return _transit(spark, data_dir)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged weather: one row per forecast hour, newest pull wins."""
    return _weather(spark, data_dir)


def stg_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged service requests: one row per request, newest pull wins."""
    return _incidents(spark, data_dir)


def transit_update_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop update of every distinct transit envelope, typed, before latest-wins."""
    return S.transit_update_versions(_raw(spark, data_dir, TRANSIT_RAW))


def weather_forecast_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast hour of every distinct weather envelope, with its lead time in hours."""
    return S.weather_forecast_vintages(_raw(spark, data_dir, WEATHER_RAW))


def incident_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every distinct incident envelope, typed, before latest-wins."""
    return S.incident_record_versions(_raw(spark, data_dir, INCIDENTS_RAW))


# ------------------------------------------------------------------ warehouse


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly UTC calendar dimension with weekend and rush-hour flags."""
    configure(spark)
    return W.dim_date(spark)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed route with its first and last report time."""
    return W.dim_route(_transit(spark, data_dir))


def dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed stop with its most frequently observed route and first and last report time."""
    return W.dim_stop(_transit(spark, data_dir))


def dim_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood (exact text): mean coordinates over known values and the request count."""
    return W.dim_neighborhood(_incidents(spark, data_dir))


def fact_transit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly punctuality per route over stop updates with a known arrival delay."""
    return W.fact_transit_performance(_transit(spark, data_dir))


def fact_incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request counts per neighborhood and service, with open and closed counts."""
    return W.fact_incident_trends(_incidents(spark, data_dir))


# ------------------------------------------------------------------ transit reports


def network_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-network punctuality per hour, counted over stop updates (not averaged over routes)."""
    return TR.network_hourly_punctuality(_transit(spark, data_dir))


def stop_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly punctuality per stop across routes; NULL stop and NULL hour form their own groups."""
    return TR.stop_hourly_punctuality(_transit(spark, data_dir))


def stop_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per stop across all routes and times."""
    return TR.stop_performance(_transit(spark, data_dir))


def route_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality per route, with early (< -60 s) and late (> 300 s) counts."""
    return TR.route_daily_performance(_transit(spark, data_dir))


def route_rush_hour_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's punctuality in rush hours against other hours, by the calendar's flag."""
    transit = _transit(spark, data_dir)
    return TR.route_rush_hour_punctuality(transit, TR.calendar(spark))


def transit_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network punctuality by ISO day of week and UTC hour of day, through the calendar."""
    transit = _transit(spark, data_dir)
    return TR.transit_weekday_hour_profile(transit, TR.calendar(spark))


def route_on_time_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and day, the on-time percentage over the trailing seven calendar days."""
    return TR.route_on_time_rolling_7day(_transit(spark, data_dir))


def top_delayed_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five routes with the highest mean delay among routes with at least 20 updates."""
    return TR.top_delayed_routes_daily(_transit(spark, data_dir))


def route_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of each route at each stop, with the route's rank within its stop."""
    return TR.route_stop_counts(_transit(spark, data_dir))


def stop_route_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops whose highest observation count is shared by two or more routes."""
    return TR.stop_route_ties(TR.route_stop_counts(_transit(spark, data_dir)))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip: its most frequent route, reporting span, stops and delays."""
    return TR.trip_summary(_transit(spark, data_dir))


def approx_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The punctuality fact's groups with an approximate distinct-trip count (HyperLogLog++)."""
    return TR.approx_trip_counts(_transit(spark, data_dir))


def approx_daily_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trips reporting per UTC day, with the exact stop-update count."""
    return TR.approx_daily_active_trips(_transit(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 95th percentile arrival delay per route (rank error n / accuracy)."""
    return TR.route_delay_percentiles(_transit(spark, data_dir))


def route_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each route's trips are spaced at each stop."""
    return AR.route_headway_regularity(_raw(spark, data_dir, TRANSIT_RAW))


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each route's trips take from one stop to the next."""
    return AR.segment_running_times(_raw(spark, data_dir, TRANSIT_RAW))


def transit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop updates whose arrival delay changed between pulls under the same report time."""
    return TR.transit_corrections(S.flatten_transit(_raw(spark, data_dir, TRANSIT_RAW)))


def transit_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of each distinct transit pull: header time, lag, entity and stop-update counts."""
    return TR.transit_feed_lag(_raw(spark, data_dir, TRANSIT_RAW))


def transit_stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transit pulls whose header time is not newer than one stored strictly earlier."""
    return TR.transit_stale_snapshots(_raw(spark, data_dir, TRANSIT_RAW))


def transit_missing_route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transit rows whose route is unknown (failing rows of the route assertion)."""
    return Q.not_null_failures(_transit(spark, data_dir), "route_id")


# ------------------------------------------------------------------ incident reports


def agency_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current open, closed and unknown-status requests per responsible agency (NULL included)."""
    return IR.agency_open_backlog(_incidents(spark, data_dir))


def neighborhood_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current open, closed and unknown-status requests per neighborhood (NULL included)."""
    return IR.neighborhood_open_backlog(_incidents(spark, data_dir))


def incident_coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per neighborhood (NULL included) that carry both coordinates."""
    return IR.incident_coordinate_quality(_incidents(spark, data_dir))


def neighborhood_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood texts that differ only in Unicode composition."""
    return IR.neighborhood_name_variants(_incidents(spark, data_dir))


def neighborhood_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request counts per neighborhood with a trailing seven-day total."""
    return IR.neighborhood_rolling_7day(_incidents(spark, data_dir))


def neighborhood_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most requested services per neighborhood, ties by service name."""
    return IR.neighborhood_top_services(_incidents(spark, data_dir))


def incident_weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per neighborhood on weekdays against weekends, through the calendar's hour-0 rows."""
    incidents = _incidents(spark, data_dir)
    return IR.incident_weekday_weekend(incidents, TR.calendar(spark))


def incident_daily_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests made within 24 hours before 2026-03-10 02:00 UTC, the first 50,000 in id order."""
    return IR.incident_daily_pull(_incidents(spark, data_dir))


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: versions seen, when, first and latest status, and when first seen closed."""
    return IR.incident_status_history(S.incident_record_versions(_raw(spark, data_dir, INCIDENTS_RAW)))


def incident_closure_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from request to the first pull that saw it closed, per neighborhood and service."""
    return IR.incident_closure_lag(S.flatten_incidents(_raw(spark, data_dir, INCIDENTS_RAW)))


def incident_agency_resolution_sla(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    """Share of requests per agency and service that were seen closed within a service-level window."""
    raw = _raw(spark, data_dir, INCIDENTS_RAW)
    return IR.incident_agency_resolution_sla(S.flatten_incidents(raw), raw, hours)


def incident_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status history of each request as validity intervals, one row per run of an unchanged status."""
    return IR.incident_scd2(S.flatten_incidents(_raw(spark, data_dir, INCIDENTS_RAW)))


def incident_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests seen closed and later seen with a known, non-closed status again."""
    versions = S.flatten_incidents(_raw(spark, data_dir, INCIDENTS_RAW))
    return IR.incident_reopened(IR.incident_scd2(versions))


def incident_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from request to resolution per neighborhood and service, from the first closed version."""
    versions = S.flatten_incidents(_raw(spark, data_dir, INCIDENTS_RAW), updates=True)
    return IR.incident_resolution_hours(versions)


def incident_nearest_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request the nearest one for the same service in the day before."""
    return IR.incident_nearest_repeat(_incidents(spark, data_dir))


def incident_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests seen in two or more records across pulls, with the distinct statuses they carried."""
    return IR.incident_id_repeats(S.incident_record_versions(_raw(spark, data_dir, INCIDENTS_RAW)))


# ------------------------------------------------------------------ weather reports


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather from the latest forecast of each hour; every aggregate skips NULLs."""
    return WR.weather_daily_summary(_weather(spark, data_dir))


def weather_hourly_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network punctuality of each hour next to that hour's latest weather forecast."""
    network = TR.network_hourly_punctuality(_transit(spark, data_dir))
    return WR.weather_hourly_transit(network, _weather(spark, data_dir))


def precipitation_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's punctuality in wet hours (precipitation > 0) against dry hours (= 0)."""
    return WR.precipitation_punctuality(_transit(spark, data_dir), _weather(spark, data_dir))


def forecast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the temperature forecast of each hour moved across pulls, first to latest."""
    return WR.forecast_revision_spread(S.flatten_weather(_raw(spark, data_dir, WEATHER_RAW)))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature forecast error by lead day against the latest forecast of the same hour."""
    return WR.forecast_error_by_lead(S.weather_forecast_vintages(_raw(spark, data_dir, WEATHER_RAW)))


def weather_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct weather pull: hours, null times, short or long arrays and missing values."""
    return WR.weather_pull_completeness(_raw(spark, data_dir, WEATHER_RAW))


def weather_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of each distinct weather pull and the span of forecast hours it carries."""
    return WR.weather_feed_lag(_raw(spark, data_dir, WEATHER_RAW))


# ------------------------------------------------------------------ feed reports


def _all_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    transit = _raw(spark, data_dir, TRANSIT_RAW)
    weather = _raw(spark, data_dir, WEATHER_RAW)
    incidents = _raw(spark, data_dir, INCIDENTS_RAW)
    return transit.unionByName(weather).unionByName(incidents)


def duplicate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload texts stored in more than one envelope row: repeated inserts, retries, replays."""
    return FR.duplicate_envelopes(_all_raw(spark, data_dir))


def pull_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stored responses per feed: rows, distinct payloads and UTF-8 bytes."""
    return FR.pull_size_daily(_all_raw(spark, data_dir))


def pull_cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive distinct pull times of a feed longer than its cadence plus grace."""
    return FR.pull_cadence_gaps(_all_raw(spark, data_dir))


def daily_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day in [start, end], how much each feed delivered; 0 where nothing came."""
    wr = _raw(spark, data_dir, WEATHER_RAW)
    tr = _raw(spark, data_dir, TRANSIT_RAW)
    ir = _raw(spark, data_dir, INCIDENTS_RAW)
    return FR.daily_feed_coverage(spark, S.stg_weather(wr), S.stg_transit(tr), S.stg_incidents(ir), wr, tr, ir)


def incident_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per distinct incident pull, flagging empty pulls and pulls exactly at the cap."""
    return FR.incident_pull_audit(_raw(spark, data_dir, INCIDENTS_RAW))


def payload_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads lacking the keys or container kinds the staging models rely on."""
    raws = {
        WEATHER_SOURCE: _raw(spark, data_dir, WEATHER_RAW),
        TRANSIT_SOURCE: _raw(spark, data_dir, TRANSIT_RAW),
        INCIDENTS_SOURCE: _raw(spark, data_dir, INCIDENTS_RAW),
    }
    return Q.payload_shape_checks(raws)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every feed's payloads, with its kind and first and last sighting."""
    return D.schema_drift_report(_all_raw(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 column assertions over staging and warehouse models, as one suite."""
    return Q.build_and_check(_transit(spark, data_dir), _weather(spark, data_dir), _incidents(spark, data_dir))


# ------------------------------------------------------------------ landing


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.classify(_raw(spark, data_dir, LANDED_FILES))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be stored as raw envelopes, with the reason."""
    return L.rejected_files(_classified(spark, data_dir))


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file contents held by two or more files, such as re-saved retries."""
    return L.landing_duplicate_files(_raw(spark, data_dir, LANDED_FILES))


# ------------------------------------------------------------------ persistent tables and streams


def _table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files read as a stream (each file arrives once).

    The file source watches a folder: the table's own when it is one, else the data folder with a
    filter selecting the table's single file.
    """
    configure(spark)
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def build_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full rebuild: stage each feed once and replace the six warehouse tables together."""
    root = root or new_run_folder(spark, "warehouse")
    return B.build_warehouse(
        spark,
        _raw(spark, data_dir, TRANSIT_RAW),
        _raw(spark, data_dir, WEATHER_RAW),
        _raw(spark, data_dir, INCIDENTS_RAW),
        root,
    )


def warehouse_sql(spark: SparkSession, data_dir: str, statement: str = AH.CITY_DAYS) -> DataFrame:
    """The rows of one SELECT statement over the staging and warehouse tables by name."""
    raws = {"stg_transit": TRANSIT_RAW, "stg_weather": WEATHER_RAW, "stg_incidents": INCIDENTS_RAW}
    models = {"stg_transit": S.stg_transit, "stg_weather": S.stg_weather, "stg_incidents": S.stg_incidents}
    return AH.warehouse_sql(spark, {name: _raw(spark, data_dir, table) for name, table in raws.items()}, models, statement)


def warehouse_last_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per warehouse table that the last day's pulls added, removed or restated."""
    return C.warehouse_changes(_raw(spark, data_dir, TRANSIT_RAW), _raw(spark, data_dir, INCIDENTS_RAW))


def ingest_landed_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the saved files as raw envelopes (appended under a fresh folder) and return them."""
    root = root or new_run_folder(spark, "landing")
    classified = _classified(spark, data_dir)
    L.append_raw(L.accepted_envelopes(classified), root)
    return spark.read.parquet(root).select("path", "source", "ingested_at", "raw_data")


def daily_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load landed files into lasting tables under ``root`` and bring the warehouse up to date.

    One run per date on which files landed; files that an earlier call loaded are skipped.
    """
    return DL.load_by_date(spark, root or new_run_folder(spark, "daily"), _raw(spark, data_dir, LANDED_FILES))


def _merge_daily(spark: SparkSession, data_dir: str, table: str, feed: str, root: str | None) -> DataFrame:
    """Merge a raw table into the current table under ``root`` one UTC ingest date at a time.

    The raw table is parsed once into typed rows partitioned by ingest date; each day's batch then
    reads only its own partition, so the cost stays linear in the number of days.
    """
    root = root or new_run_folder(spark, f"merge-{feed}")
    staged_root = new_run_folder(spark, f"pulls-{feed}")
    spec = SL.SPECS[feed]
    day = F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("none"))
    typed = SL.FLATTEN[feed](_raw(spark, data_dir, table)).select(*spec.columns).withColumn("ingest_day", day)
    typed.write.partitionBy("ingest_day").parquet(staged_root)
    staged = spark.read.schema(typed.schema).parquet(staged_root)
    days = sorted(r.ingest_day for r in staged.select("ingest_day").distinct().collect())
    for d in days:
        SL.merge_staged(spark, root, feed, staged.where(F.col("ingest_day") == d).select(*spec.columns))
    return SL.current_table(spark, root, feed) if days else staged.select(*spec.columns).limit(0)


def merge_transit_pulls(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert transit pulls day by day into a persistent current stop-update table."""
    return _merge_daily(spark, data_dir, TRANSIT_RAW, "transit", root)


def merge_weather_pulls(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert weather pulls day by day into a persistent current forecast-hour table."""
    return _merge_daily(spark, data_dir, WEATHER_RAW, "weather", root)


def merge_incident_pulls(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert incident pulls day by day into a persistent current request table."""
    return _merge_daily(spark, data_dir, INCIDENTS_RAW, "incidents", root)


def _run_latest_stream(spark: SparkSession, data_dir: str, table: str, feed: str, facts: bool, root: str | None) -> str:
    root = root or new_run_folder(spark, f"stream-{feed}")
    query = SL.stream_latest(_table_stream(spark, data_dir, table), root, f"{root}/_checkpoint", feed, facts=facts)
    query.awaitTermination()
    return root


def stream_latest_transit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream transit pulls into a current stop-update table kept by latest-wins."""
    return SL.current_table(spark, _run_latest_stream(spark, data_dir, TRANSIT_RAW, "transit", False, root), "transit")


def stream_latest_weather(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream weather pulls into a current forecast-hour table kept by latest-wins."""
    return SL.current_table(spark, _run_latest_stream(spark, data_dir, WEATHER_RAW, "weather", False, root), "weather")


def stream_latest_incidents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream incident pulls into a current request table kept by latest-wins."""
    return SL.current_table(spark, _run_latest_stream(spark, data_dir, INCIDENTS_RAW, "incidents", False, root), "incidents")


def stream_fact_transit_performance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream transit pulls and keep the hourly route punctuality fact current."""
    return SL.current_fact(spark, _run_latest_stream(spark, data_dir, TRANSIT_RAW, "transit", True, root), "transit")


def stream_fact_incident_trends(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream incident pulls and keep the daily request fact current."""
    return SL.current_fact(spark, _run_latest_stream(spark, data_dir, INCIDENTS_RAW, "incidents", True, root), "incidents")


def stream_payload_shape_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream all three raw tables and report broken payload shapes as they arrive."""
    root = root or new_run_folder(spark, "shape-checks")
    streams = {
        WEATHER_SOURCE: _table_stream(spark, data_dir, WEATHER_RAW),
        TRANSIT_SOURCE: _table_stream(spark, data_dir, TRANSIT_RAW),
        INCIDENTS_SOURCE: _table_stream(spark, data_dir, INCIDENTS_RAW),
    }
    query = SC.stream_payload_checks(streams, f"{root}/problems", f"{root}/_checkpoint")
    query.awaitTermination()
    return SC.reported_problems(spark, f"{root}/problems")


def stream_quality_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream all three raw tables and report missing values and repeated request ids per pull."""
    root = root or new_run_folder(spark, "alerts")
    streams = [_table_stream(spark, data_dir, table) for table in (WEATHER_RAW, TRANSIT_RAW, INCIDENTS_RAW)]
    SA.stream_alerts(streams, root, f"{root}/_checkpoint").awaitTermination()
    return SA.alerts(spark, root)


def stream_ingest_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream landed files into raw envelope tables, each path exactly once."""
    root = root or new_run_folder(spark, "stream-landing")
    query = SI.stream_ingest(_table_stream(spark, data_dir, LANDED_FILES), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return SI.ingested_envelopes(spark, root)
