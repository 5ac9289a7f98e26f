"""Small input tables of edge-case and malformed rows. All values are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tickloom.settings import BATCH_AS_OF

NAN, INF = math.nan, math.inf

# Number of hourly bars per symbol, including symbols that are problematic as directory names.
BAR_COUNTS_BY_SYMBOL = {
    "BTC": 420,
    "ETH": 170,
    "NOVOL": 150,
    "FLAT": 140,
    "é/x*{1}%": 45,
    "": 14,
    "007": 2,
}

TIME_CELLS = [
    *(None, "", "Datetime", "2024-02-30", "2024-01-05 24:00:00", "2024-01-05 23:59:60"),
    *(
        "2024-1-5",
        "2024-01-05Z",
        "2024-01-05 07:00",
        "2024-01-05 07:00:00\n",
        "20240105",
    ),
    *(" 2024-01-20 ", "2024-01-20T07:00:00.1234567Z", "2024-01-20 07:00:00-03:30"),
    # A timestamp in New York's spring DST gap, and timestamps far outside the usual range.
    *("2023-03-12 02:30:00", "1950-06-01 00:00:01", "2262-06-01 00:00:00"),
]
NUMBER_CELLS = [
    *(
        None,
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1,204.5",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        "\t5",
        ".",
    ),
    *(" 101.5 ", "+.5e2", "100.", "0", "-3"),
]
TEXTS = [
    "Bitcoin hit by war",
    "BTC/USD: SEC ETF surge!!!!!",
    "crypto software sanctions",
    "ETH and wall  street",
    "é-btc_inflation is not very GOOD, but HACK?? ",
    "𝐀war and bitcoinß",
    "crypto central bank 🚀 isn't slightly bad????",
    "BULLISH CRYPTO BANKING",
    "pump dump! bitcoin crude",
    "never not no good <b>'eth' & \"FOMC\"</b>",
    "[Removed] crypto war",
    "[removed] crypto war",
    " ",
    "",
    "🚀" * 60,
    "btc brent " + "filler " * 3000 + "collapse",
]
LABELS = [
    "POSITIVE",
    "NEGATIVE",
    "NEUTRAL",
    None,
    "",
    "positive",
    "Bearish",
    "BULLISH ",
]
STATUSES = ["LONG"] * 6 + ["Wait & See"] * 3 + [None, "STRONG LONG", "long", "LONG "]
LEXICON = [
    *[
        (term, "word", valence)
        for term, valence in [("good", 1.9), ("bad", -2.5), ("pump", -1.0)]
    ],
    *[("filler", "word", 0.0), ("crude", "word", NAN), ("hit", "word", None)],
    *[(term, "negation", None) for term in ("not", "no", "never", "isn't")],
    *[("very", "booster", None), ("slightly", "dampener", None)],
]
SYMBOL_PARAMS = [
    ("BTC", "BTC-USD", 0.01, 0.51, 0.03, 0.012),
    ("ETH", "ETH-USD", NAN, None, 0.025, INF),
    ("NOVOL", None, 0.01, 0.3, None, 0.01),
    ("FLAT", "OTHER-USD", 0.01, 0.0, 0.05, 0.02),
    ("NEW", "NEW-USD", 0.018, 0.52, 0.05, 0.02),
    ("GONE", "", 0.018, 0.52, 0.05, 0.02),
    ("é/x*{1}%", "é/x*{1}%-USD", 0.018, 0.52, 0.05, 0.02),
]


def hours_before_batch(hours: float) -> datetime:
    return BATCH_AS_OF - timedelta(hours=hours)


def with_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend non-contiguous IDs that exceed 32 bits and are unrelated to the input order."""
    ids = rng.sample(range(2**33, 2**33 + 10 * len(rows)), len(rows))
    return sorted((id_, *row) for id_, row in zip(ids, rows))


def price_bars(rng: random.Random) -> list[tuple]:
    rows = [("JUNK", "Datetime", "Open", "High", "Low", "Close", "Volume")]
    for lag, (symbol, n_bars) in enumerate(BAR_COUNTS_BY_SYMBOL.items()):
        price, hours = 100.0, 2.0 * lag
        for _ in range(n_bars):
            price *= 1 if symbol == "FLAT" else math.exp(rng.gauss(0, 0.012))
            hours += rng.choice([0, 0.25, 1, 1, 1, 1, 1, 2, 5])
            cells = [f"{price * factor:.3f}" for factor in (1.001, 1.01, 0.99, 1.001)]
            cells.append(None if symbol == "NOVOL" else str(rng.randrange(900)))
            if rng.random() < 0.03 and symbol in ("BTC", "é/x*{1}%"):
                cells[rng.randrange(5)] = rng.choice(NUMBER_CELLS)
            rows.append(
                (
                    symbol,
                    f"{hours_before_batch(hours)}{rng.choice(['', '+07:00', 'Z'])}",
                    *cells,
                )
            )
    rows += [("ODD", cell, "1", "1", "1", "1", "0") for cell in TIME_CELLS]
    rows += [
        ("ODD", str(hours_before_batch(30.5)), cell, "1", "2", cell, cell)
        for cell in NUMBER_CELLS
    ]
    # A zero close just before the anchor symbol's last bar makes that bar's return undefined.
    rows += [("BTC", str(hours_before_batch(-0.25)), "0", "0", "0", "0", "5")]
    rows += [("BTC", str(hours_before_batch(-0.5)), "99", "99", "99", "99", "5")]
    return with_random_ids(rng, rows)


def csv_lines() -> list[tuple]:
    files = {
        "ETH_1h.csv": [
            '"Close",Date,Volume,Datetime,Close,Adj Close',
            '"1.5",2020-01-01,"1,204.5",2024-01-02 03:00:00+07:00,9,9,surplus',
            "2.5,2020-01-01,7,2024-01-02",
            "2.5,2020-01-01,7,2024-01-02",
            "",
            "3.5,2020-01-01",
            '4.5,"say ""a, b""", 8 ,2024-01-03',
            "Close,Date,Volume,Datetime",
        ],
        "007_1h.csv": ["Date,Close", "2024-01-02,1e-8", "ETH-USD,ETH-USD"],
        "A_1h.csv_1h.csv": [",Date,Low,Close", ",2024-01-02,,4"],
        "FLAT_1h.csv": ["Datetime,Bid", "2024-01-02,1"],
        "NOVOL_1h.csv": ["Datetime,Close"],
        "_1h.csv": ["Date,Close", "2024-01-02,1"],
        "BTC_1h.csv.bak": ["Date,Close", "2024-01-02,1"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, ("HEADLESS_1h.csv", 2, "2024-01-02,1")]


def feed_bars(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker in (
        "BTC-USD",
        "ETH-USD",
        "ETH",
        "NEW-USD",
        "OTHER-USD",
        "-USD",
        "é/x*{1}%-USD",
    ):
        for hours in (
            -1,
            0,
            168,
            169,
            1461 * 24,
            1461 * 24 + 1,
            *rng.choices(range(40), k=25),
        ):
            values = [
                rng.choice([rng.uniform(90, 110)] * 8 + [None, NAN, INF])
                for _ in range(5)
            ]
            rows.append((ticker, hours_before_batch(hours), None, *values))
        rows += [
            (ticker, None, day, 1.0, 1.0, 1.0, 1.0, 1.0)
            for day in (date(2024, 1, 29), None)
        ]
    return with_random_ids(rng, rows)


def price_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(240):
        received_at = BATCH_AS_OF + timedelta(seconds=7.5 * rng.randrange(300))
        delay = timedelta(seconds=rng.choice([0, 0, 7.5, 4000, 86400, 90000]))
        ticker = rng.choice(
            ["BTC-USD"] * 3 + ["BTC", "ETH-USD", "NOVOL-USD", "FLAT-USD", "LIVE-X"]
        )
        price = rng.choice([round(rng.uniform(96, 104), 2)] * 20 + [None, NAN, 0.0])
        ts = rng.choice([received_at - delay] * 20 + [None])
        rows.append((ticker, ts, price, rng.choice([1.5, 2.0, None, INF]), received_at))
    ticks = with_random_ids(rng, rows)
    return ticks + rng.choices(ticks, k=30)


def model_scores(rng: random.Random) -> list[tuple]:
    probabilities = [
        None,
        NAN,
        0.0,
        1.0,
        1.5,
        -0.1,
        0.51,
        0.50999,
        0.52,
        0.29,
        0.57,
        0.58,
        0.07,
    ]
    rows = [
        (
            rng.choice(["BTC", "BTC", *BAR_COUNTS_BY_SYMBOL, "UNKNOWN"]),
            hours_before_batch(rng.randrange(-3, 700) / rng.choice([1, 4])),
            rng.choice([100.0] * 9 + [NAN]),
            rng.choice([*probabilities, round(rng.random(), 3)]),
        )
        for _ in range(260)
    ]
    return with_random_ids(rng, rows)


def signal_log(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        price = rng.choice(
            [round(rng.uniform(80, 120), 2)] * 20 + [NAN, 0.0, 1234567.891]
        )
        target_return = rng.choice([0.03, 0.03, 0.1, 0.3])
        exit_levels = [
            rng.choice([price * f] * 20 + [None, INF])
            for f in (1 + target_return, 1 - 0.4 * target_return)
        ]
        probability = rng.choice([None, NAN, 0.0, 50.99, 51.0, 51.01, 77.25])
        symbol = rng.choice(["BTC"] * 6 + [*BAR_COUNTS_BY_SYMBOL, "UNKNOWN"])
        created_at = hours_before_batch(rng.randrange(1, 150) * 3).replace(
            microsecond=rng.choice([0, 999999])
        )
        rows.append(
            (symbol, price, probability, rng.choice(STATUSES), *exit_levels, created_at)
        )
    rows += [
        (symbol, 100.0, 60.0, "LONG", 103.0, 97.0, BATCH_AS_OF)
        for symbol in ("ETH", "007")
    ]
    rows += [("ODD", 1.0, 60.0, "LONG", 1.5, 0.5, datetime(2023, 3, 12, 2, 15))]
    return with_random_ids(rng, rows)


def news_polls(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-01-30T07:00:00Z",
        "2023-03-12T02:30:00Z",
        "2024-02-30T07:00:00Z",
        None,
        5,
    ]
    timestamps += [
        "2024-01-30T07:00:00.1Z",
        "2024-01-30T07:00:00+00:00",
        "2024-01-30T24:00:00Z",
    ]
    sources = [{"id": 1, "name": "Wire"}] * 8 + [{"name": True}, None, "x", [1]]

    def make_article() -> object:
        article = {
            "source": rng.choice(sources),
            "title": rng.choice(
                [*TEXTS[:-1], None, 12, f"eth ETF good {rng.randrange(40)}"] * 2
            ),
            "description": rng.choice([*TEXTS, None]),
            "url": rng.choice(["https://a.example/1", None, 1.5]),
            "publishedAt": rng.choice(timestamps),
        }
        return rng.choice([article] * 20 + [None, 3, "text", [], {}])

    bodies = [
        json.dumps(
            {"status": "ok", "articles": [make_article() for _ in range(6)]},
            indent=indent,
        )
        for indent in [None] * 24 + [1]
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html></html>",
        "{'status': 'ok'}",
        '{"status": 1}',
    ]
    bodies += [
        bodies[0][:-1],
        bodies[0] + " x",
        bodies[0] + bodies[0],
        f"[{bodies[0]}]",
    ]
    bodies += [
        json.dumps({"status": "ok", "articles": value})
        for value in (None, [], "x", {"a": 1})
    ]
    languages = ["en"] * 5 + [None, "de", "EN"]
    return with_random_ids(
        rng,
        [
            (hours_before_batch(-rng.randrange(50)), rng.choice(languages), b)
            for b in bodies
        ],
    )


def market_news(rng: random.Random) -> list[tuple]:
    # A long chain of duplicate articles, linked alternately by title and by URL.
    title_url_pairs = [
        (f"{' ' * (n % 2)}Part {n // 2}", f"chain/{(n + 1) // 2}") for n in range(40)
    ]
    title_url_pairs += [("Daily briefing", None)] * 50 + [
        ("ÉCHO", ""),
        ("écho", ""),
        ("DAILY BRIEFING", ""),
    ]
    title_url_pairs += [
        (text, rng.choice([None, "a?b=1&c='2'"])) for text in TEXTS[::2] * 2
    ]
    rows = [
        (
            rng.choice(["Wire", "<A&B>", None]),
            title,
            rng.choice([*TEXTS, None]),
            url,
            rng.choice([hours_before_batch(rng.randrange(3000) / 4)] * 9 + [None]),
            rng.choice(LABELS),
            hours_before_batch(rng.randrange(100) * 3),
        )
        for title, url in title_url_pairs
    ]
    dst_gap_ts = datetime(2023, 3, 12, 2, 30)
    return with_random_ids(
        rng, [*rows, ("Wire", "Spring", None, None, dst_gap_ts, "NEUTRAL", dst_gap_ts)]
    )


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    signals = signal_log(rng)
    sent_alerts = [
        (BATCH_AS_OF, "signal", row[0], None) for row in rng.choices(signals, k=80)
    ]
    titles = (None, "Part 1", "Part 1", "écho")
    sent_alerts += [(BATCH_AS_OF, "news", signals[0][0], title) for title in titles]
    return {
        "symbol_params": SYMBOL_PARAMS,
        "price_bars": price_bars(rng),
        "csv_lines": csv_lines(),
        "feed_bars": feed_bars(rng),
        "price_ticks": price_ticks(rng),
        "model_scores": model_scores(rng),
        "signal_log": signals,
        "news_polls": news_polls(rng),
        "market_news": market_news(rng),
        "sentiment_lexicon": LEXICON,
        "sent_alerts": [*sent_alerts, (BATCH_AS_OF, "signal", None, "Part 2")],
    }
