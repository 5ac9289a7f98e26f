"""Score texts for toxicity with a k-nearest-neighbours classifier over labelled examples.

Insults make up only a few percent of a text's words, so neighbours over the full vocabulary match
on topic rather than tone. As is usual for k-NN text classifiers (Yang and Pedersen, 1997), terms
are therefore selected by their association with the label; all other words map to a single
out-of-vocabulary (OOV) term. Texts are TF-IDF vectors over that vocabulary, an exact cosine search
in a :class:`BlockMaxIndex` finds the neighbours, and their weighted vote is calibrated to a
probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import RaggedArray, lengths_to_offsets, build_struct_list_array
from tickloom.llm.block_max import ENTRY_DTYPE, BlockMaxIndex
from tickloom.llm.documents import (
    Batches,
    select_typed_columns,
    stored,
    with_columns_computed_once,
)
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.llm.text import extract_terms

# Prior intercept and slope that map a vote to log-odds before calibration on examples.
_DEFAULT_CALIBRATION = np.array([-4.0, 10.0])
_RESULT_SCHEMA = """doc_id BIGINT, score DOUBLE, terms ARRAY<STRING>,
    evidence ARRAY<STRUCT<example_id: BIGINT, cosine: DOUBLE, toxic: DOUBLE, votes: BIGINT>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity classifier."""

    neighbours: int = 15
    # Limits on the training examples (sampled by lowest hash) and on the vocabulary size.
    # Their product bounds the size of the model, which every task holds in memory.
    max_examples: int = 20_000
    max_terms: int = 1024
    # Term selection thresholds: the fraction of toxic examples containing the term, its lift over
    # the non-toxic examples, and its G statistic (15.1 corresponds to p = 0.0001).
    min_support: float = 0.005
    min_lift: float = 4.0
    min_significance: float = 15.1


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms and their IDF weights. ``idf`` has an extra entry for the OOV term."""

    terms: list[str]
    idf: np.ndarray

    def vectors(self, term_features: pa.RecordBatch) -> RaggedArray:
        """Return each text's L2-normalised TF-IDF vector, using sublinear term frequency."""
        n_texts = len(term_features)
        oov_id = len(self.terms)
        n_hits = term_features["hits"].value_lengths().to_numpy()
        hit_ids = pc.index_in(
            term_features["hits"].flatten(), pa.array(self.terms, pa.string())
        )
        text_ids = np.concatenate(
            [np.repeat(np.arange(n_texts), n_hits), np.arange(n_texts)]
        )
        term_ids = np.concatenate([hit_ids.to_numpy(), np.full(n_texts, oov_id)])
        counts = np.concatenate(
            [np.ones(len(hit_ids)), term_features["n_words"].to_numpy() - n_hits]
        )
        pair_keys, inverse = np.unique(
            (text_ids * (oov_id + 1) + term_ids)[counts > 0], return_inverse=True
        )

        entries = np.empty(len(pair_keys), ENTRY_DTYPE)
        row_ids, entries["term"] = np.divmod(pair_keys, oov_id + 1)
        weights = (1 + np.log(np.bincount(inverse, counts[counts > 0]))) * self.idf[
            entries["term"]
        ]
        entries["weight"] = weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
        return RaggedArray(entries, np.searchsorted(row_ids, np.arange(n_texts + 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model. Examples with equal vectors share an index entry under their lowest id."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    neighbours: int
    # One value per index entry, plus a trailing sentinel for "no neighbour".
    example_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1), computing IDF over all ``docs``.

    Labels with a null or no matching document are ignored. Identical texts are deduplicated, and
    conflicting labels are resolved by majority vote, with ties counted as toxic. With no examples,
    all scores are near 0.
    """
    docs_df = select_typed_columns(docs, doc_id="bigint", text="string")
    examples = stored(_build_training_examples(docs_df, labels, settings.max_examples))
    vocabulary = _compute_idf(docs_df, _select_terms(examples, settings))

    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _serialize_vectors(vocabulary.vectors(batch))
            yield batch.select(["doc_id", "toxic"]).append_column("vector", vectors)

    vectorized = _extract_term_features(examples, vocabulary.terms).mapInArrow(
        vectorize, "doc_id BIGINT, toxic INT, vector BINARY"
    )
    entries = vectorized.groupBy("vector").agg(
        F.min("doc_id"), F.count("*"), F.sum("toxic")
    )
    serialized, *stat_columns = entries.toArrow().sort_by("vector").columns
    vectors = _deserialize_vectors(serialized)
    # Cluster entries by their highest-weighted term to keep the per-block upper bounds tight.
    top_terms = [vector["term"][vector["weight"].argmax()] for vector in vectors]
    order = np.argsort(top_terms, kind="stable")
    index = BlockMaxIndex.build(vectors.take(order), len(vocabulary.idf))
    entry_stats = (np.append(column.to_numpy()[order], 0) for column in stat_columns)
    model = ToxicityModel(
        vocabulary, index, settings.neighbours, *entry_stats, _DEFAULT_CALIBRATION
    )
    return replace(model, calibration=_fit_platt_scaling(model, vectors.take(order)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the probability that each whole text is toxic, with supporting evidence.

    Each input row yields ``doc_id``, ``score``, the vocabulary ``terms`` it contains, and its
    nearest index entries as ``evidence``: ``example_id``, ``cosine``, the ``toxic`` fraction of the
    entry's examples, and the number of neighbour ``votes`` they contribute. A text that is null or
    has no words has no neighbours and is scored as a vote of 0. Ids may be null or duplicated,
    other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            queries = _serialize_vectors(
                model.vocabulary.vectors(batch)
            ).dictionary_encode()
            unique_queries = _deserialize_vectors(queries.dictionary)
            entry_ids, cosines, _ = model.index.search(unique_queries, model.neighbours)
            vote_counts = _allocate_neighbour_counts(
                model.n_examples[entry_ids], model.neighbours
            )
            toxic_rates = model.n_toxic[entry_ids] / np.maximum(
                model.n_examples[entry_ids], 1
            )
            intercept, slope = model.calibration
            scores = sigmoid(
                intercept
                + slope * _compute_weighted_vote(cosines, vote_counts, toxic_rates)
            )
            has_votes = vote_counts > 0
            evidence = build_struct_list_array(
                lengths_to_offsets(has_votes.sum(axis=1)),
                example_id=model.example_ids[entry_ids[has_votes]],
                cosine=cosines[has_votes],
                toxic=toxic_rates[has_votes],
                votes=vote_counts[has_votes],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores[queries.indices.to_numpy()],
                    "terms": batch["terms"],
                    "evidence": evidence.take(queries.indices),
                }
            )

    docs_df = select_typed_columns(docs, doc_id="bigint", text="string")
    term_features = _extract_term_features(docs_df, model.vocabulary.terms)
    return term_features.withColumn("terms", F.array_distinct("hits")).mapInArrow(
        score_batches, _RESULT_SCHEMA
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    majority_label = F.expr("INT(avg(toxic) >= 0.5) AS toxic")
    doc_labels = (
        select_typed_columns(labels, doc_id="bigint", toxic="int")
        .dropna()
        .groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(majority_label).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(limit)
    texts = docs.join(F.broadcast(sample), "doc_id").filter(
        F.col("text").rlike(r"[\p{L}\p{N}]")
    )
    return texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), majority_label)


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> list[str]:
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return []
    doc_terms = examples.select(
        "toxic", F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    )
    term_counts = doc_terms.groupBy("term").agg(
        F.expr("sum(toxic) toxic"), F.expr("sum(1 - toxic) clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = (toxic + clean) / (n_toxic + n_clean)
    observed_and_expected = (
        (toxic, n_toxic * rate),
        (clean, n_clean * rate),
        (n_toxic - toxic, n_toxic * (1 - rate)),
        (n_clean - clean, n_clean * (1 - rate)),
    )
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in observed_and_expected
    )
    significant_terms = term_counts.filter(
        (toxic >= settings.min_support * n_toxic)
        & (toxic / n_toxic >= settings.min_lift * clean / n_clean)
        & (g_statistic >= settings.min_significance)
    )
    top_terms = significant_terms.orderBy(g_statistic.desc(), "term").limit(
        settings.max_terms
    )
    return sorted(row.term for row in top_terms.collect())


def _compute_idf(docs: DataFrame, terms: list[str]) -> Vocabulary:
    """Compute each term's inverse document frequency over the whole corpus."""
    # Terms never contain spaces, so these sentinel keys cannot collide with one.
    oov_key = "other words"
    total_key = "all documents"
    oov_marker = F.array_repeat(F.lit(oov_key), F.expr("INT(n_words > size(hits))"))
    doc_terms = F.concat(
        F.array_distinct("hits"), oov_marker, F.array(F.lit(total_key))
    )
    counts_df = (
        _extract_term_features(docs, terms)
        .select(F.explode(doc_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    counts = dict(counts_df.collect())
    doc_frequencies = np.array([counts.get(term, 0) for term in [*terms, oov_key]])
    return Vocabulary(
        terms, np.log((counts.get(total_key, 0) + 1) / (doc_frequencies + 0.5))
    )


def _extract_term_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Replace ``text`` with its word count (``n_words``) and in-vocabulary words (``hits``)."""
    tokenized = with_columns_computed_once(docs, words=extract_terms("text"))
    hits = F.filter("words", lambda word: word.isin(terms))
    return with_columns_computed_once(
        tokenized, n_words=F.size("words"), hits=hits
    ).drop("text", "words")


def _allocate_neighbour_counts(n_examples: np.ndarray, k: int) -> np.ndarray:
    """Return how many of the ``k`` nearest examples each retrieved index entry contributes."""
    return np.diff(np.minimum(n_examples.cumsum(axis=1), k), prepend=0)


def _compute_weighted_vote(
    cosines: np.ndarray, vote_counts: np.ndarray, toxic_rates: np.ndarray
) -> np.ndarray:
    """Return the weighted toxic fraction, smoothed by one clean vote to damp distant neighbours."""
    weights = vote_counts * cosines**2
    return (weights * toxic_rates).sum(axis=1) / (weights.sum(axis=1) + 1)


def _fit_platt_scaling(model: ToxicityModel, entries: RaggedArray) -> np.ndarray:
    """Fit Platt scaling on each example's leave-one-out vote."""
    entry_ids, cosines, _ = model.index.search(entries, model.neighbours + 1)
    is_self = entry_ids == np.arange(len(entries))[:, None]
    n_others = model.n_examples[entry_ids] - is_self
    vote_counts = _allocate_neighbour_counts(n_others, model.neighbours)
    votes = [
        _compute_weighted_vote(
            cosines,
            vote_counts,
            (model.n_toxic[entry_ids] - label * is_self) / np.maximum(n_others, 1),
        )
        for label in (0, 1)
    ]
    design_matrix = np.column_stack([np.ones(2 * len(entries)), np.concatenate(votes)])
    weights = np.concatenate(
        [(model.n_examples - model.n_toxic)[:-1], model.n_toxic[:-1]]
    )
    return fit_logistic(
        design_matrix,
        np.repeat([0, 1], len(entries)),
        weights,
        _DEFAULT_CALIBRATION,
        0.1,
    )


def _serialize_vectors(vectors: RaggedArray) -> pa.Array:
    return RaggedArray(
        vectors.values.view(np.uint8), vectors.offsets * ENTRY_DTYPE.itemsize
    ).to_binary()


def _deserialize_vectors(serialized: pa.Array | pa.ChunkedArray) -> RaggedArray:
    raw_bytes = RaggedArray.of_bytes(serialized)
    return RaggedArray(
        raw_bytes.values.view(ENTRY_DTYPE), raw_bytes.offsets // ENTRY_DTYPE.itemsize
    )
