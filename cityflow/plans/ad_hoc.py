"""Ad hoc SQL over the staging and warehouse models by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cityflow.plans import warehouse as W
from cityflow.plans.build import publish_views
from cityflow.session import stage_once

# A city day at a glance: transit punctuality, service requests and rain.
CITY_DAYS = """
WITH days AS (SELECT DISTINCT date, day_of_week FROM dim_date),
transit AS (
    SELECT to_date(date_hour) AS date, sum(stop_update_count) AS n, sum(avg_delay_seconds * stop_update_count) / sum(stop_update_count) AS delay
    FROM fact_transit_performance GROUP BY 1
),
requests AS (SELECT date, sum(incident_count) AS n FROM fact_incident_trends GROUP BY 1),
rain AS (SELECT to_date(recorded_at) AS date, sum(precipitation_mm) AS mm FROM stg_weather GROUP BY 1)
SELECT d.date, d.day_of_week, coalesce(t.n, 0) AS stop_update_count, t.delay AS avg_delay_seconds,
    coalesce(r.n, 0) AS incident_count, w.mm AS precipitation_mm
FROM days AS d LEFT JOIN transit AS t USING (date) LEFT JOIN requests AS r USING (date) LEFT JOIN rain AS w USING (date)
WHERE t.date IS NOT NULL OR r.date IS NOT NULL
"""


def warehouse_sql(spark: SparkSession, raws: Mapping[str, DataFrame], models: Mapping[str, Callable[[DataFrame], DataFrame]], statement: str = CITY_DAYS) -> DataFrame:
    """The rows of one SELECT statement over the nine models.

    ``raws`` and ``models`` map a staging name to its raw table and model. All nine names are
    registered as views and stay readable. A view is computed only when a statement uses it. The
    feeds this statement reads are staged first, so each is parsed once, however many models use it.
    Anything but a SELECT is refused by the parser.
    """
    query = f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)"
    staged = {name: model(raws[name]) for name, model in models.items()}
    publish_views(W.warehouse_models(spark, staged["stg_transit"], staged["stg_weather"], staged["stg_incidents"]))
    read = set(spark.sql(query).inputFiles())
    used = [name for name, raw in raws.items() if read & set(raw.inputFiles())]
    if used:
        staged |= {name: stage_once(staged[name]) for name in used}
        publish_views(W.warehouse_models(spark, staged["stg_transit"], staged["stg_weather"], staged["stg_incidents"]))
    return spark.sql(query)
