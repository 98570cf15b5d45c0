"""DuckDB SQL stating what each deterministic job returns.

Each ``<job>.sql`` reads the input tables as views named after them
(``yellow_tripdata``, ``taxi_zones``, ...) and is used to check the Spark job
of the same name.  ``_staged_trips.sql`` holds the staging rules once, as the
common table expressions ``staged_yellow``, ``staged_green``, ``trips``
(both feeds, tagged) and ``zoned`` (with zone text); a job's SQL starts with
``WITH {staged_trips}`` to use them; ``{discover_trip_links}`` and
``{cascade_allocation}`` stand for those jobs' statements.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose rows carry the time of the run; their SQL leaves those columns out
# and is used by the tests only.
STAMPED = ("monthly_trip_summary", "repair_run_log")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def expected_sql(include_stamped: bool = False) -> dict[str, str]:
    """Map of job name to its SQL text."""
    staged = _text("_staged_trips.sql")
    out = {}
    for item in resources.files(__name__).iterdir():
        name = item.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        job = name[: -len(".sql")]
        if job in STAMPED and not include_stamped:
            continue
        out[job] = item.read_text().replace("{staged_trips}", staged)
    for inner in ("discover_trip_links", "cascade_allocation"):
        body = out.get(inner, "").strip()
        for job, text in out.items():
            out[job] = text.replace("{" + inner + "}", body)
    return dict(sorted(out.items()))
