"""What recent pulls changed in the warehouse, to review a refresh before people rely on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.operators.compare import count_changes
from cityflow.operators.latest import latest_by
from cityflow.plans import staging as S
from cityflow.plans import warehouse as W
from cityflow.session import stage_once

KEYS = {
    "dim_route": ["route_id"],
    "dim_stop": ["stop_id"],
    "dim_neighborhood": ["neighborhood"],
    "fact_transit_performance": ["date_hour", "route_id"],
    "fact_incident_trends": ["date", "neighborhood", "service_name"],
}


def _last_day(transit: DataFrame, incidents: DataFrame) -> dt.datetime | None:
    newest = transit.select("ingested_at").unionByName(incidents.select("ingested_at")).agg(F.max("ingested_at") - F.expr("INTERVAL 24 HOURS"))
    return newest.first()[0]


def warehouse_changes(transit_raw: DataFrame, incidents_raw: DataFrame, cut: dt.datetime | None = None) -> DataFrame:
    """Per warehouse table the rows added, removed, changed and left alike since ``cut``.

    Compares the tables built from all raw rows with those built only from rows ingested until
    ``cut``, by default a day before the newest. Payloads are parsed once for both states.
    """
    cut = cut or _last_day(transit_raw, incidents_raw)
    transit = stage_once(S.flatten_transit(transit_raw))
    incidents = stage_once(S.flatten_incidents(incidents_raw))

    def models(until: dt.datetime | None) -> dict[str, DataFrame]:
        seen = lambda rows: rows if until is None else rows.where(F.col("ingested_at") <= F.lit(until))
        stg_transit = latest_by(seen(transit), S.TRANSIT_KEY, ties=S.TRANSIT_TIES)
        stg_incidents = latest_by(seen(incidents), S.INCIDENT_KEY, ties=S.INCIDENT_TIES)
        return {
            "dim_route": W.dim_route(stg_transit),
            "dim_stop": W.dim_stop(stg_transit),
            "dim_neighborhood": W.dim_neighborhood(stg_incidents),
            "fact_transit_performance": W.fact_transit_performance(stg_transit),
            "fact_incident_trends": W.fact_incident_trends(stg_incidents),
        }

    now, before = models(None), models(cut)
    parts = [count_changes(now[name], before[name], keys).select(F.lit(name).alias("table_name"), "*") for name, keys in KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
