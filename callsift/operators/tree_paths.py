"""Leading records through a fitted tree, many at a time.

Spark ML keeps a tree as linked objects, and every task that predicts unpacks
all of them again.  A tree that was grown on many noisy records has millions of
nodes, so here they are a few flat arrays, which each Python worker reads once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreePaths:
    """The nodes in preorder, so that a left child follows its parent, and the distinct tests of inner nodes."""

    test: np.ndarray        # the number of a node's test, -1 in leaves
    right: np.ndarray       # the right child
    label: np.ndarray       # class id of the majority
    feature: np.ndarray     # of each test: the column it looks at, numeric ones first
    numeric: np.ndarray
    bound: np.ndarray       # the greatest number, or the category index, that it asks for
    hot_left: np.ndarray    # whether records of that category go left

    def walk(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each depth, the node that each record has come to; records stay in their leaves.

        The array is the same one each time and changes with the next step.
        """
        at, rows = np.zeros(len(columns[0]) if columns else 0, np.int32), np.arange(len(columns[0]) if columns else 0)
        values = np.stack(columns, 1) if columns else np.zeros((0, 0))
        while True:
            yield at
            node = at[rows]
            test = self.test[node]
            going = test >= 0
            if not going.any():
                return
            rows, node, test = rows[going], node[going], test[going]
            value, bound = values[rows, self.feature[test]], self.bound[test]
            left = np.where(self.numeric[test], value <= bound, (value == bound) == self.hot_left[test])
            at[rows] = np.where(left, node + 1, self.right[node])

    def labels_of(self, columns: list[np.ndarray]) -> np.ndarray:
        """The class id that each record gets."""
        for at in self.walk(columns):
            pass
        return self.label[at]


def read_paths(nodes: DataFrame, numbers: int, widths: tuple[int, ...]) -> TreePaths:
    """The arrays of a tree stored as Spark ML does; its slots are ``numbers`` numeric ones, then blocks of ``widths``."""
    inner = F.col("leftChild") >= 0
    stored = nodes.select(
        F.col("id").cast("int").alias("id"), F.col("rightChild").cast("int").alias("right"), F.col("prediction").cast("smallint").alias("label"),
        F.when(inner, F.col("split.featureIndex")).otherwise(-1).cast("int").alias("slot"),
        F.when(inner, F.get("split.leftCategoriesOrThreshold", F.lit(0))).otherwise(0.0).alias("bound")).toArrow()
    column = lambda name: stored[name].to_numpy()
    place, tests = column("id"), np.empty(len(stored), [("slot", np.int32), ("bound", np.float64)])
    tests["slot"], tests["bound"] = column("slot"), column("bound")
    test, right, label = np.full(len(stored), -1, np.int32), np.empty(len(stored), np.int32), np.empty(len(stored), np.int16)
    right[place], label[place] = column("right"), column("label")
    # Few tests differ: a slot's thresholds are few, and a category is on one side or the other.
    bounds, bound_at = np.unique(tests["bound"], return_inverse=True)
    found, at = np.unique(tests["slot"].astype(np.int64) * len(bounds) + bound_at, return_inverse=True)
    slot, bound = found // len(bounds), bounds[found % len(bounds)]
    test[place] = np.where(tests["slot"] < 0, -1, at)
    starts = numbers + np.cumsum([0, *widths])
    numeric = slot < numbers
    block = np.searchsorted(starts, slot, side="right") - 1
    return TreePaths(test, right, label, np.where(numeric, np.maximum(slot, 0), numbers + block), numeric,
                     np.where(numeric, bound, slot - starts[block]), bound == 1.0)


def numbers_in(columns) -> list[np.ndarray]:
    """Arrow columns as arrays of doubles; nulls are NaN, which goes right at every threshold."""
    return [c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in columns]


def predicted(shared, labels: tuple[str, ...]):
    """A column function from a record's features to its label, by the broadcast ``TreePaths``."""
    @F.arrow_udf("string")
    def label(*columns: pa.Array) -> pa.Array:
        return pa.array(labels, pa.string()).take(pa.array(shared.value.labels_of(numbers_in(columns))))
    return label
