"""Explicit schemas for the input tables and the tables that the jobs maintain.

Timestamps are timezone-naive and in UTC. Schemas are never inferred from data.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


_BAR_VALUE_FIELDS = dict.fromkeys(BAR_VALUE_COLUMNS, DOUBLE)
_DECISION_FIELDS = {
    "probability": DOUBLE,
    "status": STRING,
    "take_profit": DOUBLE,
    "stop_loss": DOUBLE,
}

INPUT_SCHEMAS = {
    "symbol_params": schema(
        symbol=STRING,
        ticker=STRING,
        move_threshold=DOUBLE,
        confidence=DOUBLE,
        tp_pct=DOUBLE,
        sl_pct=DOUBLE,
    ),
    "price_bars": schema(
        seq=BIGINT,
        symbol=STRING,
        bar_time=STRING,
        **dict.fromkeys(BAR_VALUE_COLUMNS, STRING)
    ),
    "csv_lines": schema(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "feed_bars": schema(
        seq=BIGINT, ticker=STRING, ts=TIMESTAMP_NTZ, bar_date=DATE, **_BAR_VALUE_FIELDS
    ),
    "price_ticks": schema(
        tick_id=BIGINT,
        ticker=STRING,
        ts=TIMESTAMP_NTZ,
        price=DOUBLE,
        volume=DOUBLE,
        received_at=TIMESTAMP_NTZ,
    ),
    "model_scores": schema(
        score_id=BIGINT, symbol=STRING, ts=TIMESTAMP_NTZ, price=DOUBLE, p=DOUBLE
    ),
    "signal_log": schema(
        signal_id=BIGINT,
        symbol=STRING,
        price=DOUBLE,
        **_DECISION_FIELDS,
        created_at=TIMESTAMP_NTZ
    ),
    "news_polls": schema(
        poll_id=BIGINT, fetched_at=TIMESTAMP_NTZ, lang=STRING, body=STRING
    ),
    "market_news": schema(
        news_id=BIGINT,
        source_name=STRING,
        title=STRING,
        description=STRING,
        url=STRING,
        published_at=TIMESTAMP_NTZ,
        sentiment=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "sentiment_lexicon": schema(term=STRING, kind=STRING, valence=DOUBLE),
    "market_commentary": schema(
        news_id=BIGINT,
        source_name=STRING,
        title=STRING,
        description=STRING,
        published_at=TIMESTAMP_NTZ,
    ),
    "rule_lexicon": schema(term=STRING, kind=STRING, valence=DOUBLE),
    "sent_alerts": schema(
        sent_at=TIMESTAMP_NTZ, kind=STRING, signal_id=BIGINT, title=STRING
    ),
}

HISTORY = schema(
    origin=STRING, seq=BIGINT, symbol=STRING, ts=TIMESTAMP_NTZ, **_BAR_VALUE_FIELDS
)
QUOTES = schema(
    symbol=STRING, tick_id=BIGINT, ts=TIMESTAMP_NTZ, price=DOUBLE, volume=DOUBLE
)
LIVE_BARS = schema(
    symbol=STRING,
    ts=TIMESTAMP_NTZ,
    tick_id=BIGINT,
    quoted_at=TIMESTAMP_NTZ,
    **_BAR_VALUE_FIELDS
)
HOURLY_BARS = schema(
    symbol=STRING, ts=TIMESTAMP_NTZ, **_BAR_VALUE_FIELDS, n_ticks=BIGINT
)
SYMBOLS = schema(symbol=STRING)

# score_id and poll_id identify the external score or provider response a row came from, if any.
SIGNAL_LOG = schema(INPUT_SCHEMAS["signal_log"], score_id=BIGINT)
NEWS = schema(INPUT_SCHEMAS["market_news"], poll_id=BIGINT)

OUTBOX = schema(
    kind=STRING, ref_id=BIGINT, subject=STRING, parse_mode=STRING, message=STRING
)
SCAN_RESULTS = schema(
    symbol=STRING,
    ts=TIMESTAMP_NTZ,
    price=DOUBLE,
    has_model=BOOLEAN,
    p=DOUBLE,
    **_DECISION_FIELDS
)
SIGNAL_BOARD = schema(INPUT_SCHEMAS["signal_log"], active=BOOLEAN)
EXITS = schema(
    symbol=STRING,
    signal_id=BIGINT,
    outcome=STRING,
    tick_id=BIGINT,
    exit_ts=TIMESTAMP_NTZ,
    exit_price=DOUBLE,
)
SENTIMENT_WINDOWS = schema(
    window_start=TIMESTAMP_NTZ,
    n_articles=BIGINT,
    n_positive=BIGINT,
    n_negative=BIGINT,
    n_neutral=BIGINT,
)
HEADLINES = schema(
    news_id=BIGINT,
    origin=STRING,
    created_at=TIMESTAMP_NTZ,
    title=STRING,
    sentiment=STRING,
)
PANELS = schema(
    schema(panel=STRING, item=STRING, origin=STRING, created_at=TIMESTAMP_NTZ),
    schema(price=DOUBLE, **_DECISION_FIELDS, active=BOOLEAN),
    schema(headline=STRING, sentiment=STRING, n_articles=BIGINT),
)
SIGNAL_IDS = schema(signal_id=BIGINT)

FOREST = schema(
    features=ArrayType(STRING),
    typical=ArrayType(DOUBLE),
    depth=INT,
    split_feature=ArrayType(INT),
    split_value=ArrayType(DOUBLE),
    leaf_value=ArrayType(DOUBLE),
    gain=ArrayType(DOUBLE),
)
MODELS = schema(
    symbol=STRING,
    n_rows=BIGINT,
    n_pos=BIGINT,
    outcome=STRING,
    pos_weight=DOUBLE,
    n_train=BIGINT,
    model_version=BIGINT,
    train_loss=DOUBLE,
    forest=FOREST,
)

FORECAST_COEFFICIENTS = schema(
    symbol=STRING, feature=STRING, coefficient=DOUBLE, abs_coefficient=DOUBLE, rank=INT
)

_SERIES_STATE = schema(
    symbol=STRING,
    n_bars=BIGINT,
    seq=BIGINT,
    ts=TIMESTAMP_NTZ,
    close_price=DOUBLE,
    ema=DOUBLE,
    ret_1=DOUBLE,
    ret_3=DOUBLE,
    ret_12=DOUBLE,
    bb_position=DOUBLE,
    volume_ratio=DOUBLE,
)
SERIES_TAILS = schema(
    _SERIES_STATE, trend=INT, vol_regime=DOUBLE, volume=DOUBLE, has_volume=BOOLEAN
)
CURRENT_FEATURES = schema(
    _SERIES_STATE,
    anchor_vol_1=DOUBLE,
    anchor_vol_3=DOUBLE,
    trend=INT,
    vol_regime=DOUBLE,
)
