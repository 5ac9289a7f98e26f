"""Test min-cut labelling against brute force, and main text extraction on synthetic pages."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import count_rows, generate_text, with_conflicting_columns
from tests.support import create_df
from tickloom.llm.html_extraction import (
    PRIOR_WEIGHTS,
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from tickloom.llm.min_cut import find_min_cut_labels

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

ONE, TWO, NOISE = (
    generate_text(seed, size) + "." for seed, size in enumerate((60, 45, 25))
)
LINK_LIST_HTML = "<ul>" + "<li><a href=/x>Some other page</a>" * 5 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}<p>Yes<p>{TWO}</p>"
TEXT = f"Title {ONE} Yes {TWO}"

CASES = {
    "semantic": (
        f"<head><title>t</title><style>p{{}}</style><script>a='</p>'</script><body><header><h1>Site"
        f"</h1></header><nav>{LINK_LIST_HTML}</nav><!-- <p>x --><div class=ad>{NOISE}</div><article>{BODY}"
        f"</article><aside><p>{NOISE}</aside><p>{NOISE}<footer>&copy; {NOISE}</footer>",
        TEXT,
    ),
    "named": (
        f"<div id=topMenu>{LINK_LIST_HTML}</div><div class='wrap has-sidebar'><div class=post-body>{BODY}"
        f"</div><div class=sidebar><p>{NOISE}</div></div><div id=cookie_notice>{NOISE}</div>",
        TEXT,
    ),
    "unmarked": (
        f"<div>{LINK_LIST_HTML}</div><div>{BODY}</div><div>{LINK_LIST_HTML}<div>Imprint</div></div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINK_LIST_HTML}<td>{BODY}<tr><td><a href=/>Home</a></table>",
        TEXT,
    ),
    "boilerplate inside the article": (
        f"<article><header><h1>Title</h1><a href=/>Share</a></header><p>{ONE}</p><div class=advert>"
        f"{NOISE}</div><p>Yes<p hidden>no<p>{TWO}<button>More</button>{LINK_LIST_HTML}<form>Mail us</form>"
        f"<section id=comments>{f'<article><p>{ONE}</p></article>' * 9}</section></article>",
        TEXT,
    ),
    "comments under a counting heading": (
        f"<article>{BODY}<section><h3>Comments (2)</h3><p>{NOISE}<p>{ONE}</section></article>",
        TEXT,
    ),
    "comments under a plain heading": (
        f"<main>{BODY}<div><div><h2>Kommentare</h2></div><div><p>{NOISE}</div></div></main>",
        TEXT,
    ),
    "a chapter about comments": (
        f"<article>{BODY}<section><h2>Comments</h2><p>{NOISE}</section></article>",
        f"{TEXT} Comments {NOISE}",
    ),
    "a form around everything": (
        f"<form><div class=menu>{LINK_LIST_HTML}</div>{BODY}</form>",
        TEXT,
    ),
    "a menu left open": (
        f"<nav>{LINK_LIST_HTML}<article>{BODY}</article><footer>{NOISE}",
        TEXT,
    ),
    "a link amid paragraphs": (
        f"<article><p>{ONE}<p><a href=/s>The source says so.</a><p>{TWO}</article>",
        f"{ONE} The source says so. {TWO}",
    ),
    "references and spacing": (
        "<article><p> a&amp;lt;b&#233;&#x1F642;\n\t un<i>bro</i>ken "
        "<b>x<br>y<p>1 < 2</b></i></div>z",
        "a&lt;bé🙂 unbroken x y 1 < 2z",
    ),
    "only boilerplate": (
        f"<nav>{LINK_LIST_HTML}</nav><article></article><footer>{NOISE}</footer>",
        "",
    ),
    "bare text": (ONE, ONE),
    "cut off": (f"<article><p>{ONE}<a href='/unfinis", ONE),
    "deep and long": ("<div>" * 5000 + f"<p>{TWO}" * 5000, " ".join([TWO] * 5000)),
    "endless numbers": (
        f"<article><p>{ONE}&#{'9' * 5000};&#{'0' * 5000}233;",
        f"{ONE}\N{REPLACEMENT CHARACTER}é",
    ),
    "marked sections": (
        f"<article><p>a<![if x]>b<![unknown[ x ]]>c<![ >d {ONE}",
        f"abcd {ONE}",
    ),
    "many late end tags": (
        "<b>" * 30_000 + "<div>" * 30_000 + "</b>" * 30_000 + ONE,
        ONE,
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("seed", range(4))
def test_min_cut_labels_minimize_total_cost(seed):
    rng = random.Random(seed)
    for n_nodes in range(2, 10):
        node_costs = [(rng.randrange(9), rng.randrange(9)) for _ in range(n_nodes)]
        edges = [
            (*rng.sample(range(n_nodes), 2), rng.randrange(4))
            for _ in range(2 * n_nodes)
        ]
        total_costs = [
            sum(cost[label] for cost, label in zip(node_costs, labels))
            + sum(cost for a, b, cost in edges if labels[a] != labels[b])
            for labels in [
                find_min_cut_labels(node_costs, edges),
                *product((0, 1), repeat=n_nodes),
            ]
        ]
        assert total_costs[0] == min(total_costs)


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(case):
    html, expected = CASES[case]
    assert extract_page_text(html) == expected


def test_random_markup_produces_whitespace_normalized_text():
    tags = "a article b body br div h1 h2 header hr li main nav p script svg table td title tr"
    fragments = [
        template % tag
        for tag in tags.split()
        for template in ("<%s>", "</%s>", "<%s/>", "<%s")
    ]
    fragments += [
        *"<>&;\"'=/ \n\x00",
        "<!",
        "<![",
        "]]>",
        "<!--",
        "-->",
        "<?",
        "&#",
        "&#x",
        "d800",
    ]
    fragments += [
        "<!DOCTYPE",
        "CDATA[",
        " hidden",
        " class=ad",
        "<h2>2 comments</h2>",
        NOISE,
    ]
    rng = random.Random(1)
    for _ in range(5000):
        text = extract_page_text("".join(rng.choices(fragments, k=rng.randint(1, 40))))
        assert text.encode().decode() == " ".join(text.split())


def test_extracts_main_text_from_dataframe_with_fitted_weights(spark):
    rows = [(page_id, name, *CASES[name]) for page_id, name in enumerate(CASES)]
    rows += [rows[0], (None, None, *CASES["named"])]
    pages_df = with_conflicting_columns(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    weights = fit_block_weights(pages_df)
    assert (
        dict(zip(PRIOR_WEIGHTS, weights))["linked_share"]
        < PRIOR_WEIGHTS["linked_share"]
    )
    actual = count_rows(
        extract_main_text(pages_df, weights), "page_id", "url", "text", "n_chars"
    )
    assert actual == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_empty_input_returns_default_weights_and_no_rows(spark):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    assert fit_block_weights(pages_df) == DEFAULT_WEIGHTS
    assert extract_main_text(pages_df).count() == 0
