"""Keeping the dashboard's tables current from what other jobs write into the workspace.

The tags of these tables count the commits of their sources that they reflect. A refresh therefore
reads only what is new, and one that was stopped halfway is completed by the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.signals import show_on_board
from tickloom.jobs.workspace import SEED_TAG, Workspace
from tickloom.operators import dashboard, mood, trades
from tickloom.operators.signals import latest_signals
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Table

_TAG_PREFIX = "dashboard-"


def refresh_dashboard(workspace: Workspace) -> None:
    """Bring ``board``, ``exits``, ``headlines``, ``mood_windows`` and ``panels`` up to date."""
    _refresh_signal_tables(workspace)
    _refresh_news_tables(workspace)
    board = workspace.board
    headlines = workspace.headlines

    def panels() -> DataFrame:
        stored = F.col("signal_id") <= _get_last_seeded_signal(workspace).scalar()
        signals = board.read().withColumn(
            "origin", F.when(stored, "stored").otherwise("live")
        )
        return dashboard.panels(signals, headlines.read())

    workspace.panels.replace(
        panels, _format_progress_tag(len(board.commits()), len(headlines.commits()))
    )


def _refresh_signal_tables(workspace: Workspace) -> None:
    exits = workspace.exits
    n_logged, n_quoted = _read_progress(exits) or (0, 0)
    logged = workspace.signal_log.changes(n_logged)
    quoted = workspace.quote_log.changes(n_quoted)
    if (logged.n_commits, quoted.n_commits) == (n_logged, n_quoted):
        return
    newest = materialize(latest_signals(logged.rows))
    show_on_board(workspace, newest, _format_progress_tag(logged.n_commits))
    standing = materialize(trades.get_active_signals(workspace.board.read()))

    # A new or changed signal may have been ended by a quote that came before it was logged.
    quotes = quoted.rows
    if n_quoted and logged.n_commits > n_logged:
        renewed = standing.join(newest, "signal_id", "left_semi")
        if since := renewed.agg(F.min("created_at")).first()[0]:
            quotes = quotes.union(
                workspace.quote_log.read_from("day", since.date().isoformat())
            )
    known = exits.read().join(newest, "signal_id", "left_anti")
    touches = trades.find_first_exit_ticks(quotes, standing, known)
    exits.replace(
        trades.with_exits(standing, touches),
        _format_progress_tag(logged.n_commits, quoted.n_commits),
    )


def _refresh_news_tables(workspace: Workspace) -> None:
    headlines = workspace.headlines
    windows = workspace.mood_windows
    (n_read,) = _read_progress(windows) or (0,)
    stored = workspace.news.changes(n_read)
    if stored.n_commits == n_read:
        return
    shown, counted = headlines.read(), windows.read()
    if not (n_read and stored.only_appended):
        stored = workspace.news.changes(0)
        shown = shown.limit(0)
        counted = counted.limit(0)

    tag = _format_progress_tag(stored.n_commits)
    origin = F.expr("IF(poll_id IS NULL, 'stored', 'live')")
    articles = stored.rows.withColumn("origin", origin).select(*shown.columns)
    candidates = (
        dashboard.get_latest_news(articles).drop("feed_no").union(shown).distinct()
    )
    headlines.replace(dashboard.get_latest_news(candidates), tag)
    added = mood.aggregate_sliding_sentiment(
        mood.aggregate_hourly_sentiment(stored.rows)
    )
    windows.replace(mood.sum_window_counts(added.unionByName(counted)), tag)


def _get_last_seeded_signal(workspace: Workspace) -> DataFrame:
    """At most one row. It is stored, because compaction supersedes the commit it comes from."""
    if not workspace.last_seeded_signal.commits():
        if (seeded := workspace.signal_log.committed(SEED_TAG)) is not None:
            highest = seeded.agg(F.max("signal_id").alias("signal_id"))
            workspace.last_seeded_signal.append(highest, SEED_TAG)
    return workspace.last_seeded_signal.read()


def _format_progress_tag(*n_commits: int) -> str:
    return _TAG_PREFIX + "-".join(map(str, n_commits))


def _read_progress(table: Table) -> tuple[int, ...]:
    tag = table.last_tag(_TAG_PREFIX)
    return tuple(map(int, tag.removeprefix(_TAG_PREFIX).split("-"))) if tag else ()
