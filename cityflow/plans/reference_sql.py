"""DuckDB reference SQL for the models and reports, kept beside them as ``<name>.sql`` files.

Each file is a query over the raw tables registered under their names (``transit_raw``,
``weather_raw``, ``incidents_raw``). A file that builds on staging models starts with a
``-- uses: stg_transit, ...`` line; ``reference_sql`` then prepends those models as CTEs. The
folder ``shared`` holds steps that several queries use but that are no query themselves. The SQL
computes straight from the JSON text with DuckDB's JSON functions, independently of the Spark
plans, and is used to test them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _text(name: str) -> tuple[list[str], str]:
    text = (_HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip()


def reference_sql(name: str) -> str:
    """The complete SQL of ``name``, with the staging models it uses inlined as CTEs."""
    uses, body = _text(name)
    if not uses:
        return body
    ctes = ",\n".join(f"{u.split('/')[-1]} AS (\n{reference_sql(u)}\n)" for u in uses)
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
