"""Detect documents that are contaminated with benchmark items.

A document contains an item if it includes at least ``threshold`` of the item's distinct word
shingles. Jaccard similarity cannot detect this, as the item may be a thousandth of the document, so
the search uses containment MinHash (Broder, 1997; Koslicki and Zabeti, 2019) with the items
partitioned by size (Zhu et al., 2016):

1. Items are partitioned by size into powers of two. The partition determines the length of its
   items' bottom-k sketches, and therefore the maximum hash in any of them.
2. A document probes the partitions that it is large enough to match, using its hashes up to their
   maximum hash. An item with enough sketch hits becomes a candidate.
3. Candidates are verified against the exact shingles.

A sketch is longer than the number of shingles that a contained item may be missing, so there are no
false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    with_row_key,
    disable_broadcast,
    select_typed_columns,
    restore_columns,
    stored,
    with_columns_computed_once,
)
from tickloom.llm.text import shingle_hashes, shingles, extract_terms
from tickloom.settings import TASK_MEMORY_ROWS

# Minimum number of sketch hashes that a contained item matches, provided the item is large enough.
GUARANTEED_SKETCH_HITS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Flag the documents that contain an item (``item_id``, ``text``) of the ``benchmark``.

    Words are lowercased runs of letters and digits, so matching ignores punctuation and formatting.

    Returns every input row with ``contaminated``, ``n_items`` (the number of benchmark rows it
    contains), the highest ``containment`` and its ``item_id`` (the smallest on a tie). The last two
    are null for clean documents. These columns replace input columns of the same name.

    A text or item that is null or shorter than a shingle matches nothing. Duplicate rows get the
    same result, ids may be null, an empty benchmark leaves all documents clean, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_docs = with_row_key(docs)
    items = stored(_deduplicate_items(benchmark, shingle_words, threshold))
    candidates = stored(
        _find_candidates(
            keyed_docs, stored(_build_item_sketches(items, threshold)), shingle_words
        )
    )
    matches = _verify_candidates(candidates, keyed_docs, items, shingle_words)
    best_match = F.min(
        F.struct((-F.col("containment")).alias("rank"), "item_id", "containment")
    )
    match_summary = matches.groupBy("row").agg(
        F.sum("copies").alias("n_items"), best_match.alias("best")
    )
    return restore_columns(
        keyed_docs.join(disable_broadcast(stored(match_summary)), "row", "left"),
        docs,
        contaminated=F.isnotnull("n_items"),
        n_items=F.coalesce("n_items", F.lit(0)),
        containment=F.col("best.containment"),
        item_id=F.col("best.item_id"),
    )


def _min_required_shingles(size: Column, threshold: float) -> Column:
    """Return ``ceil(size * threshold)``, using decimals to avoid floating-point error."""
    return F.ceil(size * F.lit(threshold).cast("decimal(10, 9)")).cast("int")


def _deduplicate_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per distinct word sequence, with its shingles and their hashes."""
    items = select_typed_columns(benchmark, item_id="bigint", text="string").withColumn(
        "words", extract_terms("text")
    )
    items = items.groupBy("words").agg(
        F.min("item_id").alias("item_id"), F.expr("count(*) copies")
    )
    items = items.filter(F.size("words") >= shingle_words).select(
        F.xxhash64("words").alias("item"),
        "item_id",
        "copies",
        F.array_distinct(shingles(F.col("words"), shingle_words)).alias("shingles"),
        F.array_distinct(shingle_hashes(F.col("words"), shingle_words)).alias("hashes"),
    )
    size = F.size("shingles")
    return items.withColumns(
        {"size": size, "needed": _min_required_shingles(size, threshold)}
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and sketch hash, with the ``hits`` required to become a candidate."""
    partitioned = items.withColumn("partition", F.length(F.bin("size")))
    max_size = F.expr("shiftleft(1L, partition) - 1")
    sketch_length = F.least(
        "size",
        max_size - _min_required_shingles(max_size, threshold) + GUARANTEED_SKETCH_HITS,
    )
    hashes = partitioned.select(
        "item",
        "partition",
        "needed",
        sketch_length.alias("length"),
        (sketch_length - (F.col("size") - F.col("needed"))).alias("hits"),
        F.explode("hashes").alias("hash"),
    )
    # Rank shingles shared by many items last. Otherwise a common phrase such as "which of the
    # following is" would make every document containing it a candidate for all of those items.
    hash_counts = stored(hashes.groupBy("hash").count())
    rank = F.row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    bottom_k = (
        hashes.join(hash_counts, "hash")
        .withColumn("rank", rank)
        .filter("rank <= length")
    )
    return bottom_k.select("hash", "item", "hits", "partition", "needed")


def _find_candidates(
    keyed_docs: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    # Sizes are 32-bit integers, so at most 31 rows (one per partition) are collected.
    aggregations = F.min("needed"), F.max("hash"), F.count("*")
    partition_stats = (
        sketches.groupBy("partition").agg(*aggregations).drop("partition").collect()
    )
    hash_cutoff = F.lit(None).cast("bigint")
    for min_shingles, max_hash, _ in partition_stats:
        hash_cutoff = F.greatest(
            hash_cutoff, F.when(F.col("n_shingles") >= min_shingles, max_hash)
        )
    if sum(count for *_, count in partition_stats) <= TASK_MEMORY_ROWS.get(
        keyed_docs.sparkSession
    ):
        sketches = F.broadcast(sketches)

    tokenized = with_columns_computed_once(keyed_docs, words=extract_terms("text"))
    hashed = tokenized.select(
        "row", shingle_hashes(F.col("words"), shingle_words).alias("hashes")
    )
    hashed = hashed.withColumn("n_shingles", F.size("hashes")).withColumn(
        "ceiling", hash_cutoff
    )
    probes = hashed.select(
        "row", "n_shingles", "ceiling", F.explode_outer("hashes").alias("hash")
    )
    sketch_hits = (
        probes.filter("hash <= ceiling")
        .join(sketches, "hash")
        .filter("n_shingles >= needed")
    )
    hit_counts = sketch_hits.groupBy("row", "item", "hits").agg(
        F.count_distinct("hash").alias("found")
    )
    return hit_counts.filter("found >= hits").select("row", "item")


def _verify_candidates(
    candidates: DataFrame, keyed_docs: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the candidates whose exact ``containment`` meets the threshold."""
    candidate_items = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    item_hashes = candidate_items.selectExpr(
        "explode(transform(shingles, s -> xxhash64(s))) AS wanted"
    )
    item_hashes = stored(item_hashes.distinct())
    candidates = disable_broadcast(candidates)

    candidate_docs = with_columns_computed_once(
        keyed_docs.join(candidates, "row", "left_semi"), words=extract_terms("text")
    )
    doc_shingles = candidate_docs.select(
        "row", F.explode(shingles(F.col("words"), shingle_words)).alias("shingle")
    )
    # Filter before the shuffle: exploded shingles are many times the text's size, and few can match.
    if item_hashes.count() <= TASK_MEMORY_ROWS.get(keyed_docs.sparkSession):
        join_condition = F.xxhash64("shingle") == F.col("wanted")
        doc_shingles = doc_shingles.join(
            F.broadcast(item_hashes), join_condition, "left_semi"
        )
    group_cols = ["row", "item", "item_id", "copies", "size", "needed"]
    item_shingles = candidates.join(items, "item").select(
        *group_cols, F.explode("shingles").alias("shingle")
    )
    overlap_counts = (
        item_shingles.join(doc_shingles.distinct(), ["row", "shingle"])
        .groupBy(group_cols)
        .count()
    )
    return overlap_counts.filter("count >= needed").withColumn(
        "containment", F.expr("count / size")
    )
