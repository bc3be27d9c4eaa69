"""Check every plan that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from barloom.operators.skew import MAX_ROWS_SETTING
from barloom.session import session_setting
from tests.support.compare import assert_same_rows, run_sql

TOPICS = [
    "ingestion",
    "loading",
    "timeframes",
    "features",
    "upkeep",
    "strategies",
    "research",
    "live",
]

PLANS = {
    name.lower(): (getattr(import_module(f"barloom.plans.{topic}"), name.lower()), sql)
    for topic in TOPICS
    for name, sql in vars(import_module(f"barloom.plans.{topic}_sql")).items()
    if name[0].isupper() and not hasattr(import_module("barloom.plans.sql_parts"), name)
}

# Together, these plans cover every operation that has a separate code path for long series.
PLANS_TO_CUT = [
    "intraday_features",
    "align_benchmark",
    "align_as_received",
    "indicators_after_updates",
    "rsi_zone_episodes",
    "signal_forward_returns",
    "atr_trailing_stop",
    "intraday_backtest",
    "load_and_align",
]


@pytest.fixture(scope="class", params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the selected plans concurrently, since query planning dominates runtime on tables this small."""
    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_plan(name):
        return PLANS[name][0](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in dict.fromkeys(selected_plans)}
    pool.shutdown(cancel_futures=True)


class TestEveryPlan:
    @pytest.mark.parametrize("name", PLANS)
    def test_matches_reference_sql(self, results, folder, name):
        assert_same_rows(results[name].result(), run_sql(PLANS[name][1], folder))


def test_every_reference_query_returns_rows_on_edge_case_tables(odd_tables):
    assert [
        name
        for name, (_, sql) in PLANS.items()
        if not run_sql(sql, odd_tables).num_rows
    ] == []


@pytest.mark.parametrize("name", PLANS_TO_CUT)
def test_plan_matches_reference_sql_when_long_series_are_split(spark, odd_tables, name):
    plan, sql = PLANS[name]
    with session_setting(spark, MAX_ROWS_SETTING, "50"):
        assert_same_rows(plan(spark, odd_tables), run_sql(sql, odd_tables))


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.000001, None]},
        {"key": ["a", "b"], "value": [None, 1.0]},
        {"key": ["a", "c"], "value": [1.0, None]},
        {"key": ["a", "b"], "value": [1, None]},
        {"key": ["a", "b", "b"], "value": [1.0, None, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["b", "a"], "value": [None, 1.0]}), pa.table(other)
        )
