"""Test as-of joins against a brute-force search over all row pairs."""

import random

import pytest

from tests.support import column, create_df, at_hour
from tickloom.operators.asof import asof_join

LEFT_SCHEMA = "id BIGINT, key STRING, ts TIMESTAMP_NTZ"
RIGHT_SCHEMA = "match_id BIGINT, key STRING, match_ts TIMESTAMP_NTZ, value DOUBLE"
ORDER_COLUMNS = (("ts", "id"), ("match_ts", "match_id"))


def brute_force_asof_match(left_ts, candidates, direction):
    if left_ts is None:
        return None
    earlier = max(((ts, id_) for ts, id_ in candidates if ts <= left_ts), default=None)
    later = min(((ts, id_) for ts, id_ in candidates if ts >= left_ts), default=None)
    options = {"backward": [earlier], "forward": [later], "nearest": [earlier, later]}[
        direction
    ]
    best = min(
        filter(None, options), key=lambda match: abs(match[0] - left_ts), default=None
    )
    return best and best[1]


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_brute_force(spark, tiny_limits, direction, by):
    rng = random.Random(3)
    timestamps = [at_hour(n) for n in range(40)] + [at_hour(20)] * 20 + [None]
    left_rows = [(n, rng.choice("aaab?"), rng.choice(timestamps)) for n in range(200)]
    right_rows = [
        (n, rng.choice("ab"), rng.choice(timestamps[4:30:2] + [None]), None)
        for n in range(25)
    ]
    right_df = create_df(spark, right_rows, RIGHT_SCHEMA)
    joined_df = asof_join(
        create_df(spark, left_rows, LEFT_SCHEMA),
        right_df if by else right_df.drop("key"),
        *ORDER_COLUMNS,
        by,
        direction
    )

    def get_candidates(key):
        return [
            (ts, id_)
            for id_, right_key, ts, _ in right_rows
            if ts and (not by or right_key == key)
        ]

    expected = [
        brute_force_asof_match(ts, get_candidates(key), direction)
        for _, key, ts in left_rows
    ]
    assert column(joined_df, "match_id", "id") == expected


def test_null_in_matched_row_is_not_forward_filled(spark):
    left_df = create_df(spark, [(1, "a", at_hour(3))], LEFT_SCHEMA)
    right_df = create_df(
        spark, [(1, "a", at_hour(1), 5.0), (2, "a", at_hour(2), None)], RIGHT_SCHEMA
    )
    assert column(asof_join(left_df, right_df, *ORDER_COLUMNS, ["key"]), "value") == [
        None
    ]


def test_rejects_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="key"):
        asof_join(
            create_df(spark, [], LEFT_SCHEMA),
            create_df(spark, [], RIGHT_SCHEMA),
            *ORDER_COLUMNS
        )
