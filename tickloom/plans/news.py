"""Queries that ingest, label, display and analyse news."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.sentiment_rules import FULL_RULES
from tickloom.functions.topics import TOPIC_TERMS
from tickloom.jobs import news as jobs
from tickloom.jobs.workspace import Workspace
from tickloom.models.news_labeller import fit_predict_sentiment
from tickloom.operators import alerts, dashboard, mood, news, sentiment, stories
from tickloom.operators.bars import clean_bars
from tickloom.sources.inputs import read_input
from tickloom.sources.news_json import (
    ARRIVAL_ORDER,
    parse_polls,
    read_articles,
    report_unreadable,
)


def _read_news_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "news_polls")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "market_news")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sentiment_lexicon")


def scan_news_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the provider's raw JSON responses to one row per article."""
    polls = _read_news_polls(spark, data_dir)
    report_unreadable(parse_polls(polls))
    return read_articles(polls)


def relevant_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English articles mentioning crypto with geopolitics, macroeconomics or regulation."""
    relevant = news.relevant_articles(read_articles(_read_news_polls(spark, data_dir)))
    return relevant.select(
        *ARRIVAL_ORDER, "title", *[f"is_{topic}" for topic in TOPIC_TERMS]
    )


def valid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that have a title and were not withdrawn, with their publish time."""
    valid = news.valid_articles(read_articles(_read_news_polls(spark, data_dir)))
    return valid.select(*ARRIVAL_ORDER, "title", "published_at", "time_assumed")


def newest_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ten most recently published relevant articles and drop any that were withdrawn."""
    return news.newest_published(
        news.relevant_articles(read_articles(_read_news_polls(spark, data_dir)))
    )


def unseen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each incoming title that is not already stored."""
    articles = read_articles(_read_news_polls(spark, data_dir))
    return news.unseen_titles(articles, _stored(spark, data_dir)).drop("fetched_at")


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store new relevant articles with their sentiment and return the inserted rows."""
    workspace = Workspace.fresh(spark, "ingest-news")
    jobs.seed_news(workspace, _stored(spark, data_dir))
    inserted = jobs.ingest_news(
        workspace, _read_news_polls(spark, data_dir), _read_lexicon(spark, data_dir)
    )
    return inserted.selectExpr("title", "* EXCEPT (title, poll_id)")


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly collector metrics: failed polls, rejected requests, valid and new articles."""
    return news.poll_health(
        parse_polls(_read_news_polls(spark, data_dir)), _stored(spark, data_dir)
    )


def distinct_titles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct title counts per source."""
    return news.distinct_titles_daily(read_articles(_read_news_polls(spark, data_dir)))


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each lexicon term, including market-specific ones, in stored news."""
    return sentiment.lexicon_hits(
        _stored(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each stored article using the negation, emphasis and contrast rules."""
    scored = sentiment.with_sentiment(
        _stored(spark, data_dir), _read_lexicon(spark, data_dir)
    )
    return scored.select("news_id", "score", "sentiment")


def full_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each stored article using the full published rule set, including idioms."""
    lexicon = _read_lexicon(spark, data_dir)
    scored = sentiment.with_sentiment(_stored(spark, data_dir), lexicon, FULL_RULES)
    return scored.select("news_id", "score", "sentiment")


def commentary_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label informal commentary using a rule lexicon with idioms and emoticons."""
    lexicon = read_input(spark, data_dir, "rule_lexicon")
    commentary = read_input(spark, data_dir, "market_commentary")
    scored = sentiment.with_sentiment(commentary, lexicon, sentiment.rules_of(lexicon))
    return scored.select("news_id", "score", "sentiment")


def relabel_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the entire news table with the current lexicon and return the changed labels."""
    workspace = Workspace.fresh(spark, "relabel-news")
    jobs.seed_news(workspace, _stored(spark, data_dir))
    return jobs.relabel_news(workspace, _read_lexicon(spark, data_dir))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the stored labels and predict sentiment for all articles."""
    return fit_predict_sentiment(_stored(spark, data_dir))


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily news sentiment for geopolitics, macroeconomics and regulation."""
    return sentiment.topic_sentiment_daily(
        _stored(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently stored articles for the dashboard's news panel."""
    return dashboard.news_feed(_stored(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels in the ten most recently stored articles for the dashboard's sentiment gauge."""
    return dashboard.count_sentiments(_stored(spark, data_dir))


def newest_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently stored article."""
    return dashboard.get_latest_articles_by_id(_stored(spark, data_dir))


def news_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an HTML-safe alert for each stored article, tagged with its sentiment."""
    return alerts.news_alerts(_stored(spark, data_dir)).drop("title")


def signal_news_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged signal to the news sentiment shown on the dashboard at that time."""
    log = read_input(spark, data_dir, "signal_log")
    return mood.join_signal_news_context(log, _stored(spark, data_dir))


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each article's sentiment with the anchor symbol's move over the next three hours."""
    bars = clean_bars(read_input(spark, data_dir, "price_bars"))
    return mood.compute_price_reaction(_stored(spark, data_dir), bars)


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored articles into stories, linking reprints and retitled copies."""
    return stories.cluster_stories(_stored(spark, data_dir))
