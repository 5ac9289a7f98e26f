"""Trading model defaults and session settings that limit the workload per task."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

# All other symbols use this symbol's volatility as a proxy for market-wide volatility.
ANCHOR_SYMBOL = "BTC"

# Symbols tracked unless others are configured:
# symbol, ticker, large-move threshold, confidence threshold, take-profit and stop-loss distance.
DEFAULT_SYMBOLS = (
    ("BTC", "BTC-USD", 0.010, 0.51, 0.030, 0.012),
    ("ETH", "ETH-USD", 0.010, 0.52, 0.025, 0.008),
    ("SOL", "SOL-USD", 0.018, 0.53, 0.050, 0.020),
    ("XRP", "XRP-USD", 0.018, 0.52, 0.050, 0.020),
    ("BNB", "BNB-USD", 0.010, 0.51, 0.030, 0.012),
)

# Fallbacks for unconfigured symbols and missing parameters.
DEFAULT_MOVE_THRESHOLD = 0.018
DEFAULT_CONFIDENCE = 0.52

# Signal statuses emitted by the scanner.
LONG = "LONG"
WAIT = "Wait & See"

# Sentiment labels.
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
SENTIMENTS = (POSITIVE, NEGATIVE, NEUTRAL)

# Feature columns, in the order the model expects.
FEATURES = (
    "ret_1",
    "ret_3",
    "ret_12",
    "bb_position",
    "volume_ratio",
    "anchor_vol_1",
    "anchor_vol_3",
    "trend",
    "vol_regime",
)
ANCHOR_FEATURES = ("anchor_vol_1", "anchor_vol_3")
OWN_FEATURES = tuple(name for name in FEATURES if name not in ANCHOR_FEATURES)

SEED = 42

# Default as-of time for named queries: when the data directory is assumed to have been captured.
BATCH_AS_OF = datetime(2024, 1, 31)


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which an operator switches strategy, configurable via Spark conf."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Ordered groups with at most this many rows are never split into blocks.
MAX_UNSPLIT_GROUP_ROWS = SizeThreshold("spark.tickloom.uncutGroupRows", 50_000)

# Maximum number of rows a single task holds in memory.
TASK_MEMORY_ROWS = SizeThreshold("spark.tickloom.taskMemoryRows", 1_000_000)

# Entries per page of the high/low summary traversed by first-touch searches.
PAGE_ROWS = SizeThreshold("spark.tickloom.pageRows", 256)


def get_chunk_size(spark: SparkSession) -> int:
    """Return the rows per chunk for Python tasks whose input can be split arbitrarily."""
    return min(MAX_UNSPLIT_GROUP_ROWS.get(spark), TASK_MEMORY_ROWS.get(spark))
