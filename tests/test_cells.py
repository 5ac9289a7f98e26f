"""Tests for parsing numbers from untrusted string values."""

from tests.support import column, create_df
from tickloom.functions.cells import parse_number
from tickloom.sources.scratch import materialize


def test_parse_number_casts_once_and_accepts_only_finite_decimals(spark, capsys):
    valid_values = [
        "0.1",
        " -12.5 ",
        "+.5",
        "3.",
        "-0.0",
        "4.9e-324",
        "-1.7976931348623157e308",
    ]
    invalid_values = [
        "1e999",
        "-1e999",
        "9" * 400,
        "NaN",
        "inf",
        "1d",
        "1,000",
        "",
        None,
    ]
    raw_df = create_df(
        spark, list(enumerate(valid_values + invalid_values)), "id INT, cell STRING"
    )
    parsed_df = materialize(raw_df).withColumn("number", parse_number("cell"))
    expected = [*map(float, valid_values), *[None] * len(invalid_values)]
    assert repr(column(parsed_df, "number", "id")) == repr(expected)
    parsed_df.explain("formatted")
    assert capsys.readouterr().out.count("try_cast(") == 1
