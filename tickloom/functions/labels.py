"""Column expressions for mapping scores to labels and interpreting stored labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.cells import finite_or_null
from tickloom.settings import LONG, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS

# Sentiment scores with an absolute value below this threshold are neutral.
NEUTRAL_BAND = 0.05

LABEL_COUNTS = {f"n_{label.lower()}": label for label in SENTIMENTS}


def sentiment_label(score_col: str) -> Column:
    """Map a sentiment score between -1 and 1 to its label."""
    score = F.col(score_col)
    return (
        F.when(score >= NEUTRAL_BAND, POSITIVE)
        .when(score <= -NEUTRAL_BAND, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def sentiment_marker(sentiment_col: str) -> Column:
    """Map a stored label to ``up``, ``down`` or ``neutral``.

    Matching is case-insensitive and accepts both positive/negative and bullish/bearish labels.
    """
    label = F.upper(sentiment_col)
    return (
        F.when(label.isin(POSITIVE, "BULLISH"), "up")
        .when(label.isin(NEGATIVE, "BEARISH"), "down")
        .otherwise("neutral")
    )


def label_counts() -> list[Column]:
    """Return aggregates that count articles in total and per ``sentiment`` label (exact match)."""
    exprs = [
        f"count_if(sentiment = '{label}') AS {name}"
        for name, label in LABEL_COUNTS.items()
    ]
    return [F.expr(expr) for expr in ("count(*) AS n_articles", *exprs)]


def is_active() -> Column:
    """Return whether the dashboard shows a logged signal as an active trade. Never null."""
    active = (finite_or_null("probability") > 0) & F.col("status").contains(LONG)
    return F.coalesce(active, F.lit(False))
