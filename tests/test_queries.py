"""Compare each named query with its reference SQL.

Queries run on the sample tables, and on edge-case rows with limits low enough to split every group.
"""

import pytest

from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    run_reference_sql,
    override_limits,
    to_records,
    started,
)
from tickloom.plans import sql
from tickloom.plans.catalog import discover_queries

QUERIES_WITH_SQL = sorted(set(discover_queries()) & set(sql.names()))
# Queries with a message column, whose wording the reference SQL does not specify.
ALERT_SQL_NAMES = {
    "signal_alerts": "signal_alert_fields",
    "news_alerts": "news_alert_fields",
    "alert_outbox": "due_alerts",
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark):
    with override_limits(spark, TINY_LIMITS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with started(spark, query_names, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", ALERT_SQL_NAMES)
def test_alerts_match_reference_sql_and_messages_include_display_fields(
    results, data_dir, name
):
    alerts = results[name].result()
    assert_same_rows(
        alerts.drop_columns("message"),
        run_reference_sql(ALERT_SQL_NAMES[name], data_dir),
    )
    display_fields = [
        n
        for n in alerts.schema.names
        if n.endswith(("_text", "_html", "pair", "marker"))
    ]
    for alert in to_records(alerts):
        assert alert["message"]
        assert all((alert[field] or "") in alert["message"] for field in display_fields)
