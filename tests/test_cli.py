"""End-to-end tests for the CLI commands."""

import re

import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    column,
    run_reference_sql,
    at_hour,
    to_records,
    append_part_file,
)
from tickloom.cli import main
from tickloom.settings import BATCH_AS_OF


@pytest.fixture
def tickloom(workspace, awkward_dir):
    def run_cli(*args, as_of=BATCH_AS_OF):
        main(
            [
                *args,
                "--data",
                awkward_dir,
                "--workspace",
                workspace.root,
                f"--as-of={as_of}",
            ]
        )

    return run_cli


def test_interrupted_batch_run_resumes_and_stages_run_standalone(
    tickloom, workspace, awkward_dir, failing_commit, capsys
):
    tickloom("seed")
    n_logged = workspace.signal_log.read().count()
    with failing_commit("outbox"), pytest.raises(OSError, match="power cut"):
        tickloom("run")
    tickloom("run")

    history_df = workspace.history.read()
    assert_same_rows(history_df, run_reference_sql("sync_bars", awkward_dir))
    scan = workspace.scans.read().toArrow()
    assert sorted(scan["symbol"].to_pylist()) == sorted(
        set(column(history_df, "symbol"))
    )
    assert workspace.signal_log.read().count() == n_logged + scan.num_rows
    long_symbols = sorted(
        row["symbol"] for row in to_records(scan) if row["status"] == "LONG"
    )
    assert column(workspace.outbox.read(), "subject", "subject") == long_symbols != []
    for row in to_records(scan):
        assert (row["p"] > 0) == row["has_model"]
        assert row["probability"] == approx(100 * row["p"], abs=0.005)

    tickloom("scan", as_of="2024-02-01")
    assert_same_rows(workspace.scans.committed("run-20240201T000000"), scan)

    tickloom("compact")
    assert "/history/commit=00000001.append.seed." in capsys.readouterr().out
    tickloom("dashboard")
    assert workspace.signal_log.read().count() == n_logged + 2 * scan.num_rows
    dashboard_lines = capsys.readouterr().out.splitlines()
    for row in to_records(scan):
        [line] = [
            line
            for line in dashboard_lines
            if re.match(rf"\| *{re.escape(row['symbol'])}\|", line)
        ]
        assert f"{row['price']:,.4f}" in line and "00:00:00" in line


def test_force_positive_trains_symbol_without_positive_labels(tickloom, workspace):
    tickloom("seed")
    tickloom("train", "--force-positive", "--known-moves-only")
    flat_model = workspace.models.read().filter("symbol = 'FLAT'").first()
    assert (flat_model.n_rows, flat_model.n_pos, flat_model.outcome) == (
        102,
        1,
        "trained",
    )


def test_bootstraps_from_csv_files_default_symbols_and_lexicon(workspace, tmp_path):
    (tmp_path / "BTC_1h.csv").write_text("Datetime,Close\n2024-01-01 00:00:00,5\n")
    (tmp_path / "words.txt").write_text('grim\t-2.7\t0.4\t[-3, -2]\n")\t1.0\n')
    append_part_file(
        tmp_path,
        "feed_bars",
        [(1, "SOL-USD", at_hour(1), None, 2.0, 2.0, 2.0, 2.0, 9.0)],
    )
    # The article is synthetic test data.
    body = '{"articles": [{"title": "Grim inflation news for bitcoin"}]}'
    append_part_file(tmp_path, "news_polls", [(1, at_hour(1), "en", body)])
    common_args = [
        "--data",
        str(tmp_path),
        "--workspace",
        workspace.root,
        f"--as-of={at_hour(2)}",
    ]

    main(["import-csv", str(tmp_path), *common_args])
    main(["sync", *common_args])
    main(
        [
            "stream",
            "news-ingestion",
            "--lexicon",
            str(tmp_path / "words.txt"),
            *common_args,
        ]
    )
    assert column(workspace.history.read(), "origin", "symbol") == ["file", "feed"]
    assert column(workspace.news.read(), "sentiment") == ["NEGATIVE"]
