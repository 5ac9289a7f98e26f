"""Reference boosted-tree helpers used to validate the library's models."""

import numpy as np
import pandas as pd
from tickloom.settings import FEATURES

ROW_HASH = f"pmod(xxhash64(CAST(ts AS TIMESTAMP_NTZ), seq), {2**31 - 1}) AS row_hash"


def impute_features(row: dict, fill_values: list[float]) -> list[float]:
    return [
        fill_value if row[name] is None else row[name]
        for name, fill_value in zip(FEATURES, fill_values)
    ]


def predict_tree(tree, x) -> float:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if x[feature] <= threshold else right
    return tree


def predict_stored_forest(forest: dict, row: dict) -> float:
    """Return the predicted probability for a row, given a forest in the model store's format."""
    x = impute_features(row, forest["typical"])
    n_internal_nodes = 2 ** forest["depth"] - 1
    margin = 0.0
    for tree_index, tree_offset in enumerate(
        range(0, len(forest["split_value"]), n_internal_nodes)
    ):
        node = 0
        while node < n_internal_nodes:
            split_index = tree_offset + node
            node = (
                2 * node
                + 1
                + (
                    x[forest["split_feature"][split_index]]
                    > forest["split_value"][split_index]
                )
            )
        margin += forest["leaf_value"][
            tree_index * (n_internal_nodes + 1) + node - n_internal_nodes
        ]
    return 1 / (1 + np.exp(-margin))
