"""The command line: run batch jobs, streams and named queries."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.sentiment_rules import CORE_RULES, FULL_RULES, Rules
from tickloom.jobs import history, market, news, signals
from tickloom.jobs.database import copy_changes
from tickloom.jobs.workspace import Workspace
from tickloom.operators import dashboard
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.csv_bars import read_csv_lines, write_csv_bars
from tickloom.sources.database import Database
from tickloom.sources.inputs import (
    has_input,
    read_lexicon_file,
    read_or_default,
    stream_input,
)
from tickloom.streaming.bars import CycleBars, FeedUpserts, HourlyBars, QuoteLog
from tickloom.streaming.features import CurrentFeatures, Retraining
from tickloom.streaming.live import LiveJobs, copying_to, dashboard_jobs
from tickloom.streaming.market import CycleSignals, MarketLoop
from tickloom.streaming.news import MoodWindows, NewsAlerts, NewsIngestion
from tickloom.streaming.signals import Board, Decisions, ExitWatch

# Each stream with the input table that it follows, and those that it looks things up in.
STREAMS = {
    job.name: (job, source, lookups)
    for job, source, *lookups in (
        (MarketLoop, "price_ticks", "symbol_params"),
        (NewsIngestion, "news_polls", "sentiment_lexicon"),
        (CycleBars, "price_ticks"),
        (CycleSignals, "price_ticks", "symbol_params"),
        (HourlyBars, "price_ticks"),
        (QuoteLog, "price_ticks"),
        (ExitWatch, "price_ticks", "signal_log"),
        (FeedUpserts, "feed_bars", "price_bars"),
        (CurrentFeatures, "price_bars"),
        (Retraining, "price_bars", "symbol_params"),
        (Decisions, "model_scores", "symbol_params"),
        (Board, "signal_log"),
        (NewsAlerts, "market_news", "sent_alerts"),
        (MoodWindows, "market_news"),
    )
}


@dataclass
class Commands:
    """The commands; each method's first line is its help text."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def _workspace(self) -> Workspace:
        if not self.options.workspace:
            raise SystemExit("This command needs --workspace.")
        return Workspace(self.spark, self.options.workspace)

    @property
    def _rules(self) -> Rules:
        return FULL_RULES if self.options.full_rules else CORE_RULES

    @property
    def _recipe(self) -> market.Recipe:
        names = ("known_moves_only", "force_positive", "retrain_every")
        return market.Recipe(**{name: getattr(self.options, name) for name in names})

    @property
    def _database(self) -> Database | None:
        url = self.options.database
        file = self.options.properties
        properties = json.loads(Path(file).read_text(encoding="utf-8")) if file else {}
        return Database(url, properties) if url else None

    def _stream(self, table: str) -> DataFrame:
        return stream_input(
            self.spark, self.options.data, table, self.options.files_per_batch
        )

    def _input(self, table: str) -> DataFrame:
        if table == "sentiment_lexicon" and self.options.lexicon:
            return read_lexicon_file(self.spark, self.options.lexicon)
        return read_or_default(self.spark, self.options.data, table)

    def seed(self) -> None:
        """Take over the price history, signal log and news table that the data folder has."""
        seeders = {
            "price_bars": history.seed_history,
            "signal_log": signals.seed_signal_log,
            "market_news": news.seed_news,
        }
        for table, take_over in seeders.items():
            if has_input(self.spark, self.options.data, table):
                take_over(self._workspace, self._input(table))

    def import_csv(self) -> None:
        """Replace the history of the symbols that have a <symbol>_1h.csv file in a folder."""
        history.import_csv(
            self._workspace, read_csv_lines(self.spark, self.options.folder)
        )

    def export_csv(self) -> None:
        """Write the history to a new folder of CSV files."""
        write_csv_bars(history.whole_history(self._workspace), self.options.folder)

    def sync(self) -> None:
        """Load missing symbols and upsert stale ones from the feed."""
        feed = self._input("feed_bars")
        params = self._input("symbol_params")
        history.sync_history(self._workspace, feed, params, self.options.as_of)

    def train(self) -> None:
        """Train and publish one model per symbol."""
        bars = history.whole_history(self._workspace)
        market.train(
            self._workspace, bars, self._input("symbol_params"), recipe=self._recipe
        )

    def scan(self) -> None:
        """Score each symbol's newest bar, log the signals and queue the alerts."""
        bars = history.whole_history(self._workspace)
        as_of = self.options.as_of
        self._show(
            market.scan(self._workspace, bars, self._input("symbol_params"), as_of)
        )

    def run(self) -> None:
        """Sync, train and scan. Repeat with the same --as-of to resume a stopped run."""
        feed = self._input("feed_bars")
        params = self._input("symbol_params")
        as_of = self.options.as_of
        self._show(
            market.sync_train_scan(self._workspace, feed, params, as_of, self._recipe)
        )

    def ingest_news(self) -> None:
        """Store the new relevant articles with their sentiment."""
        polls = self._input("news_polls")
        lexicon = self._input("sentiment_lexicon")
        news.ingest_news(self._workspace, polls, lexicon, rules=self._rules)

    def relabel_news(self) -> None:
        """Label all stored articles anew."""
        lexicon = self._input("sentiment_lexicon")
        self._show(news.relabel_news(self._workspace, lexicon, self._rules))

    def queue_alerts(self) -> None:
        """Queue every LONG signal and title that has not been announced."""
        workspace = self._workspace
        log = workspace.signal_log.read()
        articles = workspace.news.read()
        params = self._input("symbol_params")
        sent = self._input("sent_alerts")
        self._show(signals.queue_alerts(workspace, log, articles, params, sent))

    def dashboard(self) -> None:
        """Print the signal board, the mood gauge and the news feed."""
        articles = self._workspace.news.read()
        self._show(
            dashboard.build_signal_board(self._workspace.signal_log.read()).orderBy(
                "symbol"
            )
        )
        self._show(dashboard.count_sentiments(articles))
        self._show(dashboard.news_feed(articles).drop("description"))

    def copy_to_database(self) -> None:
        """Write new and changed signals and articles to the database at a JDBC URL."""
        copy_changes(self._workspace, self._database)

    def compact(self) -> None:
        """Merge the small files that streams leave, and list the folders that are then unused."""
        for table in self._workspace.tables():
            table.compact()
            for folder in table.superseded():
                print(folder)

    def stream(self) -> None:
        """Run a stream: every --interval, or else until it has caught up."""
        kind, source, lookups = STREAMS[self.options.name]
        choices = {
            NewsIngestion: [self._rules],
            MarketLoop: [self._recipe, self.options.as_of],
            Retraining: [self._recipe],
        }
        job = kind(self._workspace, *map(self._input, lookups), *choices.get(kind, []))
        sources = {job: self._stream(source)}
        self._run_live(LiveJobs(self._workspace, sources, copying_to(self._database)))

    def live(self) -> None:
        """Run the market loop and news ingestion together, and keep the dashboard current."""
        streams = map(self._stream, ("price_ticks", "news_polls"))
        lookups = map(self._input, ("symbol_params", "sentiment_lexicon"))
        choices = (self._recipe, self._rules, self.options.as_of, self._database)
        self._run_live(dashboard_jobs(self._workspace, *streams, *lookups, *choices))

    def query(self) -> None:
        """Run a named query on the data folder, and print it or write it to --output."""
        result = discover_queries()[self.options.name](self.spark, self.options.data)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            self._show(result)

    def _run_live(self, jobs: LiveJobs) -> None:
        if self.options.finish:
            jobs.run_to_end()
        else:
            jobs.run(self.options.interval)

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.options.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands and their options."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    shared = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    common, training, sentiment, login, streaming = shared
    common.add_argument("--data", default=".", help="the folder of the input tables")
    common.add_argument(
        "--workspace", help="the folder of the tables that the jobs maintain"
    )
    common.add_argument(
        "--as-of", type=datetime.fromisoformat, default=now, help="the UTC clock"
    )
    common.add_argument("--rows", type=int, default=50, help="how many rows to print")
    training.add_argument(
        "--known-moves-only", action="store_true", help="omit unfinished labels"
    )
    training.add_argument(
        "--force-positive", action="store_true", help="train calm symbols too"
    )
    training.add_argument(
        "--retrain-every", type=int, metavar="BATCHES", help="for streams"
    )
    training.set_defaults(retrain_every=market.DEFAULT_RECIPE.retrain_every)
    sentiment.add_argument(
        "--lexicon", help="a tab-separated word list, instead of the table"
    )
    sentiment.add_argument(
        "--full-rules", action="store_true", help="also apply idioms and more"
    )
    login.add_argument(
        "--properties", help="a JSON file with the user, password and so on"
    )
    streaming.add_argument(
        "--database", metavar="URL", help="copy every batch there over JDBC"
    )
    streaming.add_argument("--files-per-batch", type=int)
    ending = streaming.add_mutually_exclusive_group()
    ending.add_argument(
        "--interval", help='keep running, for example every "30 seconds"'
    )
    ending.add_argument("--finish", action="store_true", help="the input is complete")

    parser = argparse.ArgumentParser(
        "tickloom", description="Market signals and news sentiment."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[common, *shared], help=method.__doc__
        )
        command.set_defaults(method=method)
        return command

    add(Commands.seed)
    add(Commands.import_csv).add_argument("folder")
    add(Commands.export_csv).add_argument("folder")
    add(Commands.sync)
    add(Commands.train, training)
    add(Commands.scan)
    add(Commands.run, training)
    add(Commands.ingest_news, sentiment)
    add(Commands.relabel_news, sentiment)
    add(Commands.queue_alerts)
    add(Commands.dashboard)
    add(Commands.compact)
    add(Commands.copy_to_database, login).add_argument("database", metavar="url")
    add(Commands.live, training, sentiment, login, streaming)
    stream = add(Commands.stream, training, sentiment, login, streaming)
    stream.add_argument("name", choices=STREAMS)

    query = add(Commands.query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options.method(
        Commands(SparkSession.getActiveSession() or build_session(), options)
    )
