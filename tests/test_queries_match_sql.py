"""Every query that has SQL beside it gives the same rows as that SQL.

A replayed feed is cut at a random place as well as in the middle, so every such job stops twice.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from random import Random
from threading import local

import pytest

from gaugeflow import plans
from gaugeflow.plans import alerts, joins, lateness, rankings, running, windows
from gaugeflow.streaming import replay
from tests.helpers import to_multiset, run_duckdb_query

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
RECORDED_DATA_QUERIES = [
    rankings.top_event_levels,
    rankings.streamed_top_levels,
    running.highest_reading,
    windows.reading_sessions,
    lateness.lateness_audit,
    joins.pairs_in_interval,
    alerts.alert_episodes,
]
CASES = [(query, "odd") for query in SQL_BY_QUERY] + [
    (q, "sf0.01") for q in RECORDED_DATA_QUERIES
]


@pytest.fixture(scope="module")
def folders(odd_dir, recordings):
    return {"odd": odd_dir, "sf0.01": str(recordings / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """The selected cases, run a few at a time: on so few rows they mostly wait for planning."""
    even_cuts, own = replay._even_cuts, local()

    def with_a_random_cut(positions, row_count, parts):
        places = sorted(position for (position,) in positions.dropna().collect())
        return sorted(
            {*even_cuts(positions, row_count, parts), own.random.choice(places)}
        )

    def run(query, data):
        own.random = Random(query.__name__)
        rows = query(spark, folders[data])
        return rows.columns, to_multiset(rows)

    tests = [item for item in request.session.items if item.parent is request.node]
    selected = [test.callspec.params for test in tests]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "_even_cuts", with_a_random_cut)
        pool = ThreadPoolExecutor(6)
        yield {
            (case["query"], case["data"]): pool.submit(run, **case) for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "data"), CASES)
def test_query_matches_its_sql(results, folders, query, data):
    expected_columns, expected_rows = run_duckdb_query(
        SQL_BY_QUERY[query], folders[data]
    )
    columns, rows = results[query, data].result()
    assert expected_rows, "the input should give this query something to return"
    assert columns == expected_columns
    assert rows == expected_rows
