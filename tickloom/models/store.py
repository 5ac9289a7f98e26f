"""Versioned storage for published models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import MODELS
from tickloom.settings import FEATURES
from tickloom.sources.table import Table


class ModelStore(Table):
    """A table with one row per symbol: its training outcome and, if trained, its trees as arrays.

    Each model stores its own feature order. All models from a training run are published
    atomically, so readers see either the previous set or the new one, and a failed run changes
    nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MODELS)

    def publish(self, models: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the stored models, assigning the next version number."""
        version = F.when(F.isnotnull("forest"), len(self.commits()) + 1)
        return self.replace(models.withColumn("model_version", version), tag)

    def feature_order(self) -> list[str]:
        """Return the saved models' feature order, or the default if no model is saved."""
        saved_row = self.read().select("forest.features").dropna().first()
        return list(saved_row[0] if saved_row else FEATURES)
