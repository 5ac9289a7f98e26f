"""Extract the main text of web pages, removing boilerplate with a minimum cut.

Each text block is a node. A classifier's costs for labelling it content or boilerplate are its edge
capacities to the two terminals, and smoothness edges connect blocks that are consecutive or close
in the element tree. As a result, a short line in an article is kept and a long one in a menu is
dropped.

The classifier sums log-odds from the markup and from block features. The feature weights are
learned from pages with marked regions, and generalize to pages without them.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import RaggedArray, split_batches_by_size
from tickloom.llm.documents import BATCH_BYTES, Batches, select_typed_columns
from tickloom.llm.html_blocks import HEADING_TAGS, Block, Box, Region, text_blocks
from tickloom.llm.logistic import fit_logistic
from tickloom.llm.min_cut import find_min_cut_labels

# Block features and their prior weights, in log-odds.
PRIOR_WEIGHTS = {
    "constant": -1.5,
    "log_length": 0.8,
    "linked_share": -5.0,
    "ends_a_sentence": 0.7,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "in_wordiest_box": 2.5,
}
DEFAULT_WEIGHTS = tuple(PRIOR_WEIGHTS.values())

# The cap on the log-odds from block features, and the log-odds magnitude for each region type.
MAX_FEATURE_LOG_ODDS = 4.0
REGION_LOG_ODDS = {
    Region.UNMARKED: 0.0,
    Region.NAMED_CONTENT: 2.5,
    Region.MAIN: 6.0,
    Region.ARTICLE: 8.0,
    Region.BOILERPLATE: 12.0,
}
# Cut costs for separating consecutive blocks, and blocks in sibling elements with the same tag.
ADJACENCY_COST = 0.5
SIBLING_COST = 2.0

_CAPACITY_SCALE = 1000
_TYPICAL_CHARS = 60
_MAX_TREE_DISTANCE = 6
# Strength of the regularization towards the prior weights, relative to the mean loss per block.
_PRIOR_STRENGTH = 0.2


def fit_block_weights(
    pages: DataFrame, sample_pages: int = 2000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit the block feature weights, using the pages' marked regions as labels.

    About ``sample_pages`` pages are sampled by hash, and at most ``max_blocks`` of their blocks are
    used. Returns ``DEFAULT_WEIGHTS`` if there are no labelled blocks.
    """

    def extract_labelled_blocks(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", BATCH_BYTES):
            rows = []
            for blocks in map(text_blocks, batch["html"].to_pylist()):
                markup_log_odds = _compute_markup_log_odds(blocks)
                labelled = np.column_stack(
                    [markup_log_odds > 0, _extract_block_features(blocks)]
                )
                rows.extend(labelled[abs(markup_log_odds) > MAX_FEATURE_LOG_ODDS])
            yield pa.record_batch(
                {"block": RaggedArray.of_arrays(rows, np.float64).to_lists()}
            )

    typed_pages = select_typed_columns(pages, page_id="bigint", html="string")
    stride = max(1, typed_pages.count() // sample_pages)
    sample = typed_pages.filter(F.xxhash64("page_id", "html") % stride == 0).select(
        "html"
    )
    labelled_blocks = sample.mapInArrow(extract_labelled_blocks, "block ARRAY<DOUBLE>")
    sampled_blocks = (
        labelled_blocks.orderBy(F.xxhash64("block"))
        .limit(max_blocks)
        .toArrow()["block"]
    )
    training_data = (
        sampled_blocks.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(DEFAULT_WEIGHTS))
    )
    labels = training_data[:, 0].astype(int)
    features = training_data[:, 1:]
    sample_weights = 0.5 / np.bincount(labels)[labels]
    return tuple(
        fit_logistic(
            features, labels, sample_weights, np.array(DEFAULT_WEIGHTS), _PRIOR_STRENGTH
        )
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Apply :func:`extract_page_text` to each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row. Null or empty HTML
    produces ``""``, and malformed HTML is parsed on a best-effort basis. Ids and URLs may be null or
    duplicated, other columns are ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "html", BATCH_BYTES):
            texts = [
                extract_page_text(html, weights) for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_pages = select_typed_columns(
        pages, page_id="bigint", url="string", html="string"
    )
    extracted = typed_pages.mapInArrow(
        extract_batches, "page_id BIGINT, url STRING, text STRING"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(
    html: str | None, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> str:
    """Return a page's content blocks in order, joined by spaces. Ties count as boilerplate."""
    blocks = text_blocks(html)
    log_odds = np.clip(
        _extract_block_features(blocks) @ weights,
        -MAX_FEATURE_LOG_ODDS,
        MAX_FEATURE_LOG_ODDS,
    ) + _compute_markup_log_odds(blocks)
    # Negative log-probabilities of the boilerplate and content labels.
    costs = np.logaddexp(0, np.outer(log_odds, [1, -1])) * _CAPACITY_SCALE
    edges = (
        (a, b, round(cost * _CAPACITY_SCALE))
        for a, b, cost in _build_smoothness_edges(blocks)
    )
    labels = find_min_cut_labels(costs.round().astype(int).tolist(), edges)
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    non_link_chars: Counter[Box] = Counter()
    for text, link_density, box in blocks:
        non_link_chars[box.parent or box] += len(text) * (1 - link_density)
    top_container = max(non_link_chars, key=non_link_chars.get, default=None)
    rows = [
        (
            1.0,
            math.log(len(text) / _TYPICAL_CHARS),
            link_density,
            text.rstrip("\"')»”’")[-1:] in tuple(".!?…。"),
            box.tag in ("p", "pre", "blockquote"),
            box.tag in HEADING_TAGS,
            top_container in _iter_ancestors(box, 3)
            or (box.tag == "h1" and box.parent in _iter_ancestors(top_container, 3)),
        )
        for text, link_density, box in blocks
    ]
    return np.array(rows, float).reshape(-1, len(DEFAULT_WEIGHTS))


def _compute_markup_log_odds(blocks: list[Block]) -> np.ndarray:
    """Return per-block log-odds that favour the page's content region and penalize the rest.

    The content region is the most specific one with at least a fifth of the non-link,
    non-boilerplate text, so that a teaser marked as an article does not outrank unmarked main text.
    """
    regions = np.array([block.box.region for block in blocks], int)
    non_link_fraction = np.array([1 - block.linked for block in blocks])
    non_link_chars = (
        non_link_fraction
        * [len(block.text) for block in blocks]
        * (regions != Region.BOILERPLATE)
    )
    region_priority = Region.ARTICLE, Region.MAIN, Region.NAMED_CONTENT, Region.UNMARKED
    content_region = next(
        region
        for region in region_priority
        if 5 * non_link_chars[regions >= region].sum() >= non_link_chars.sum()
    )
    log_odds = REGION_LOG_ODDS[content_region] * np.where(
        regions >= content_region, non_link_fraction, -1
    )
    return np.where(
        regions == Region.BOILERPLATE, -REGION_LOG_ODDS[Region.BOILERPLATE], log_odds
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to its previous sibling."""
    last_index_by_parent: dict[Box | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, ADJACENCY_COST + _compute_edge_cost(
                blocks[index - 1].box, block.box
            )
        sibling_index = last_index_by_parent.get(block.box.parent, index - 1)
        if sibling_index < index - 1:
            yield sibling_index, index, _compute_edge_cost(
                blocks[sibling_index].box, block.box
            ) / 2
        last_index_by_parent[block.box.parent] = index


def _compute_edge_cost(box_a: Box, box_b: Box) -> float:
    """Return the sibling cost, halved for each extra step of tree distance and for differing tags."""
    cost = SIBLING_COST if box_a.tag == box_b.tag else SIBLING_COST / 2
    for distance in range(_MAX_TREE_DISTANCE + 1):
        if box_a is box_b:
            return cost / 2 ** max(distance - 2, 0)
        box_a, box_b = (
            (box_a.parent, box_b)
            if box_a.depth > box_b.depth
            else (box_b.parent, box_a)
        )
    return 0.0


def _iter_ancestors(box: Box | None, max_levels: int) -> Iterator[Box]:
    while box and max_levels:
        yield box
        box, max_levels = box.parent, max_levels - 1
