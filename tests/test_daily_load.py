"""The daily load on hand-made landed files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import rows_of
from fixtures import INCIDENT_PULLS, TRANSIT_PULLS, WEATHER_PULLS

from cityflow.plans import daily_load, quality, staging, warehouse
from cityflow.sources import landing

LISTING = "path string, modification_time timestamp, length long, content binary"


@pytest.fixture(scope="module")
def listing(spark):
    """Every hand-made pull as a file that landed when it was pulled, and three that cannot be stored."""
    rows = []
    for feed, pulls in (("transit", TRANSIT_PULLS), ("weather", WEATHER_PULLS), ("incidents", INCIDENT_PULLS)):
        for at, payload in pulls.items():
            rows.append((f"landing/{feed}/dt={at[:10]}/{at[11:].replace(':', '')}.json", dt.datetime.fromisoformat(at), json.dumps(payload).encode()))
    rows.append(("landing/transit/dt=2026-04-06/again.json", dt.datetime(2026, 4, 8, 1), rows[0][2]))
    rows += [(f"landing/weather/dt=2026-04-0{i}/bad.json", dt.datetime(2026, 4, i, 5), bad) for i, bad in ((6, b""), (7, b"\xff\xfe"), (9, b'{"a":1} x'))]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], LISTING)


def everything(spark, root):
    return {name: rows_of(daily_load.read_loaded(spark, root, name)) for name in (*daily_load.LOADED_TABLES, daily_load.REPORT)}


@pytest.fixture(scope="module")
def loaded(spark, listing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("daily"))
    state = {r.table_name: r.row_count for r in daily_load.load_by_date(spark, root, listing).collect()}
    return root, state, everything(spark, root)


def test_every_file_is_in_one_table(listing, loaded):
    _, state, _ = loaded
    assert list(state) == daily_load.LOADED_TABLES
    assert state["landing_rejects"] == 3 and state["transit_raw"] == 4 and state["dim_date"] == 26_304
    assert sum(state[t] for t in (*daily_load.RAW_TABLES, "landing_rejects")) == listing.count()


def test_warehouse_equals_the_models_over_all_raw_rows(spark, loaded):
    root, state, content = loaded
    raw = lambda name: daily_load.read_loaded(spark, root, name)
    models = warehouse.warehouse_models(spark, staging.stg_transit(raw("transit_raw")), staging.stg_weather(raw("weather_raw")), staging.stg_incidents(raw("incidents_raw")))
    for name in warehouse.WAREHOUSE_TABLES:
        assert content[name] == rows_of(models[name].select(*daily_load.read_loaded(spark, root, name).columns)), name
        assert state[name] == len(content[name])
    assert content[daily_load.REPORT] == rows_of(quality.check_report(models))


def test_repeated_run_adds_nothing(spark, listing, loaded):
    root, _, content = loaded
    assert not daily_load.load_run(spark, root, listing)
    assert everything(spark, root) == content


def test_any_split_into_runs_ends_the_same(spark, listing, loaded, tmp_path):
    root = str(tmp_path)
    late, early = listing.where("path like '%2026-04-07%' or path like '%0915%'"), listing
    assert daily_load.load_run(spark, root, late) and daily_load.load_run(spark, root, early)
    assert everything(spark, root) == loaded[2]


def test_failed_run_leaves_the_tables_readable_and_can_be_repeated(spark, listing, loaded, tmp_path, monkeypatch):
    root = str(tmp_path)
    daily_load.load_run(spark, root, listing.where("modification_time < '2026-04-07'"))
    before = everything(spark, root)
    with monkeypatch.context() as broken:
        broken.setattr(quality, "check_report", lambda models: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_load.load_run(spark, root, listing)
    assert everything(spark, root) == before
    assert daily_load.load_run(spark, root, listing)
    assert everything(spark, root) == loaded[2]


def test_no_files_give_empty_tables_and_the_calendar(spark, listing, tmp_path):
    state = daily_load.load_by_date(spark, str(tmp_path), listing.where("false"))
    assert {r.table_name: r.row_count for r in state.collect()} == {t: 26_304 if t == "dim_date" else 0 for t in daily_load.LOADED_TABLES}
    assert landing.REJECT_COLUMNS == daily_load.read_loaded(spark, str(tmp_path), "landing_rejects").columns
