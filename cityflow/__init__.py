"""cityflow: a PySpark library that turns polled city-data JSON feeds into analysis-ready tables.

Three feeds are stored as raw envelopes (one row per API response): transit trip updates,
hourly weather forecasts and daily service-request (311-style) pulls. The library flattens
them into typed staging tables that keep the latest version of each record, builds calendar,
route, stop and neighborhood dimensions with punctuality and request-trend facts, reports on
data quality, and keeps all of it current with Structured Streaming.

Layout:

- ``sources``    reading raw envelope tables, landing saved response files, writing tables
- ``functions``  column expressions: JSON access, time, measures
- ``operators``  reusable DataFrame operators: flattening, latest-wins, top-n, rolling sums,
                 time spines, upserts
- ``plans``      the models and reports, as DataFrame -> DataFrame compositions
- ``streaming``  incremental ingest and latest-wins maintenance
- ``jobs``       one entry point per model or report, taking (spark, data_dir)
"""

from cityflow.session import configure

__all__ = ["configure"]
