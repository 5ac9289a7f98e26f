"""Test that series tails can be computed from the most recent bars instead of the full history."""

import pytest

from tests.support import assert_same_rows, create_df, at_hour, override_limits
from tickloom.operators.incremental import extend_series, get_series_tails
from tickloom.schemas import SERIES_TAILS
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS
from tickloom.sources.scratch import materialize


def make_edge_case_bars(spark):
    """Build bars with duplicates, zero closes, empty and null symbols, and trailing null volumes."""
    records = [
        {"symbol": symbol, "seq": n, "ts": at_hour(n // 2), "close_price": float(n % 7)}
        | {"volume": 1.0 + n % 3 if n < 30 else None}
        for symbol, n_bars in (("LONG", 600), ("", 60), (None, 60), ("SHORT", 2))
        for n in range(n_bars)
    ]
    return materialize(create_df(spark, records + records[::9], SERIES_TAILS.toDDL()))


@pytest.mark.parametrize(("uncut_rows", "count"), [(10_000, 40), (400, 5), (400, 60)])
def test_dropping_early_rows_preserves_series_tails(spark, uncut_rows, count):
    bars_df = make_edge_case_bars(spark)
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: uncut_rows}):
        trimmed_df = materialize(
            extend_series(bars_df.filter("false"), bars_df, keep_last=count)
        )
    assert trimmed_df.count() < bars_df.count()
    assert_same_rows(
        get_series_tails(trimmed_df, count),
        get_series_tails(extend_series(bars_df.filter("false"), bars_df), count),
    )
