"""Cluster duplicate articles into stories, even when their titles are not identical."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.sources.scratch import materialize


def cluster_stories(news: DataFrame) -> DataFrame:
    """Assign each article a ``story_id`` (the story's lowest ``news_id``) and a ``story_size``.

    Articles are linked if they share a URL or a title, ignoring surrounding spaces and ASCII case
    in titles. Each story is a connected component of the resulting graph.
    """
    components = connected_components(_build_duplicate_edges(news))
    stories = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("story_id"), F.count("*").alias("story_size")
        )
    )
    assignments = components.join(stories, "component").withColumnRenamed(
        "node", "news_id"
    )
    return (
        news.select("news_id")
        .join(assignments, "news_id", "left")
        .selectExpr(
            "news_id",
            "coalesce(story_id, news_id) AS story_id",
            "coalesce(story_size, 1) AS story_size",
        )
    )


def _build_duplicate_edges(news: DataFrame) -> DataFrame:
    """Link each article to the first with the same URL or title, avoiding all-pairs edges."""
    normalized_title = F.translate(
        F.trim("title"), string.ascii_uppercase, string.ascii_lowercase
    )
    match_keys = (
        news.withColumn("title", normalized_title)
        .selectExpr("news_id", "posexplode(array(url, title)) AS (kind, mark)")
        .filter("mark != ''")
    )
    key_counts = match_keys.groupBy("kind", "mark").agg(
        F.min("news_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    duplicate_keys = materialize(key_counts.filter("n_copies > 1"))
    return match_keys.join(duplicate_keys, ["kind", "mark"]).selectExpr(
        "news_id AS a", "first_id AS b"
    )
