"""Test HyperMinHash against theoretical values, and near-duplicate groups against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    count_rows,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tickloom.llm.arrays import RaggedArray
from tickloom.llm.hyperminhash import HyperMinHash
from tickloom.llm.near_dedup import SimilaritySettings, group_near_duplicates


def make_sketch_pairs(
    n_pairs: int, n_shared: int, n_exclusive: int
) -> list[np.ndarray]:
    rng = np.random.default_rng(n_exclusive)
    hashes = rng.integers(
        2**64, size=(n_pairs, n_shared + 2 * n_exclusive), dtype=np.uint64
    )
    sides = hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:]
    return [
        HyperMinHash().sketch(RaggedArray.of_arrays(list(side), np.uint64))
        for side in sides
    ]


def brute_force_near_dedup(rows: list[tuple], shingle_words: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    component_labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            component_labels = [
                component_labels[a] if label == component_labels[b] else label
                for label in component_labels
            ]
    result = Counter()
    for label in set(component_labels):
        members = [
            index for index in range(len(rows)) if component_labels[index] == label
        ]
        members.sort(key=lambda index: (rows[index][0] is None, rows[index][0]))
        representative = members[0]
        for index in members:
            result[
                rows[index][0],
                len(shingle_sets[index]),
                rows[representative][0],
                index == representative,
            ] += 1
    return result


@pytest.mark.parametrize("own", [1, 20, 1000])
def test_jaccard_estimate_and_band_match_rate_are_accurate_across_set_sizes(own):
    sketcher, (left, right) = HyperMinHash(), make_sketch_pairs(200, 8 * own, own)
    sizes = np.full(200, 9 * own)
    assert sketcher.jaccard(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.8, abs=0.01
    )
    band_matches = sketcher.band_keys(left) == sketcher.band_keys(right)
    assert band_matches.mean() == pytest.approx(0.8**8, abs=0.02)
    assert band_matches.any(axis=1).all()


def test_disjoint_sets_collide_at_expected_rate():
    left, right = make_sketch_pairs(2000, 0, 2000)
    expected = HyperMinHash().expected_collisions(np.array([2000]), np.array([2000]))[0]
    assert ((left == right) & (left != 0)).sum() / 2000 == pytest.approx(
        expected, rel=0.2
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilaritySettings(shingle_words=2, block_documents=7), SimilaritySettings()],
)
def test_groups_match_brute_force(spark, likeness):
    base_text = generate_text("base", 40 * likeness.shingle_words)
    chain_words = generate_text("walk", 400).split()
    numbers = list(map(str, range(likeness.shingle_words + 9)))
    rows = [
        (i * 7 % 120, apply_random_edits(base_text, i, 1 + i % 6)) for i in range(120)
    ]
    rows += [(300 - i, " ".join(chain_words[8 * i : 8 * i + 100])) for i in range(30)]
    rows += [(400 + i, generate_text("copied", 30)) for i in range(50)]
    rows += [
        (500, " ".join(numbers)),
        (501, " ".join(numbers[:-2])),
        (502, " ".join(numbers[3:])),
    ]
    rows += [
        (510, "WORD\n"),
        (511, "É"),
        (512, "é"),
        (None, generate_text("copied", 30)),
        *make_edge_case_documents(),
    ]

    groups_df = group_near_duplicates(documents(spark, rows), likeness)
    actual = count_rows(groups_df, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == brute_force_near_dedup(rows, likeness.shingle_words)
    assert actual[501, 8, 500, False] == actual[502, 7, 502, True] == 1


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_lsh_band_settings_with_low_recall():
    with pytest.raises(ValueError, match="would miss"):
        SimilaritySettings(threshold=0.5)
    SimilaritySettings(
        threshold=0.5, sketcher=HyperMinHash(bands=128, band_registers=3)
    )
