"""Per-symbol settings: ticker, large-move threshold, required confidence and risk levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.cells import finite_or_null
from tickloom.settings import DEFAULT_CONFIDENCE, DEFAULT_MOVE_THRESHOLD

DEFAULT_PARAMS = {
    "move_threshold": DEFAULT_MOVE_THRESHOLD,
    "confidence": DEFAULT_CONFIDENCE,
}


def with_params(rows: DataFrame, params: DataFrame, *param_names: str) -> DataFrame:
    """Join the named settings by symbol, falling back to defaults where they are defined.

    The settings table grows with the number of symbols, so there is no broadcast hint:
    Spark broadcasts it while its files are small, and splits skewed keys beyond that.
    """
    double_cols = {name for name, dtype in params.dtypes if dtype == "double"}
    param_cols = [
        finite_or_null(name).alias(name) if name in double_cols else name
        for name in param_names
    ]
    joined = rows.join(params.select("symbol", *param_cols), "symbol", "left")
    return joined.withColumns(
        {
            name: F.coalesce(name, F.lit(DEFAULT_PARAMS[name]))
            for name in param_names
            if name in DEFAULT_PARAMS
        }
    )


def with_validated_params(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Add all settings, and a ``problem`` column reporting the first missing required setting."""
    param_names = (
        "ticker",
        "move_threshold",
        "confidence",
        "tp_pct",
        "sl_pct",
        "listed",
    )
    validation_error = F.expr("""CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
                WHEN tp_pct IS NULL OR sl_pct IS NULL THEN 'no_risk_levels' END""")
    joined = with_params(rows, params.withColumn("listed", F.lit(True)), *param_names)
    return joined.withColumn("problem", validation_error).drop("listed")


def find_symbols_missing_risk_levels(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Return the symbols in ``rows`` that are missing a take-profit or stop-loss setting."""
    risk_levels = with_params(
        rows.select("symbol").distinct(), params, "tp_pct", "sl_pct"
    )
    return risk_levels.filter("tp_pct IS NULL OR sl_pct IS NULL").select("symbol")
