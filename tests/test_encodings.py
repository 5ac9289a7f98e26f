"""Test that stored tables skip Parquet dictionary encoding for typically high-cardinality columns."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from tests.support import create_df, at_hour
from tickloom.sources.scratch import materialize


def test_dictionary_encodes_strings_but_not_prices_or_timestamps(spark, workspace):
    bar = {"origin": "stored", "symbol": "BTC", "ts": at_hour(0), "close_price": 1.0}
    bars_df = create_df(spark, [bar] * 100, workspace.history.schema.toDDL()).coalesce(
        1
    )
    for stored_df in (
        materialize(bars_df.drop("symbol")),
        workspace.history.append(bars_df),
    ):
        row_group = pq.read_metadata(
            unquote(urlparse(stored_df.inputFiles()[0]).path)
        ).row_group(0)
        column_chunks = map(row_group.column, range(row_group.num_columns))
        assert {
            chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
        } == {"origin"}
