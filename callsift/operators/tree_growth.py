"""Growing a classification tree whose size grows with its training records.

MLlib reads all records again for every few thousand nodes of a level, so a deep
tree on noisy records takes time with the square of their number.  Here only nodes
with very many records are split by passes over all of them.  Below these, the
records are grouped by node, and each group's part of the tree is grown in one task.

The splits are those that MLlib's tree finds: the same candidate thresholds, the
same Gini gain, and the first of equal splits.  The nodes are stored in the form in
which Spark saves its trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.session import new_work_dir

PART_ROWS = 250_000         # a node with at most so many records is grown in one task
BLOCK_ROWS = 250_000        # records that are stored, and looked at, together
SAMPLE_ROWS = 10_000        # records from which candidate thresholds are taken

TALLY = "node int, feature int, value int, label int, n bigint"
SPLIT = "node int, gain double, feature int, value int, hot_left boolean, on_left array<double>"
PART = ("part int, id int, leftChild int, rightChild int, prediction double, impurity double, impurityStats array<double>, "
        "gain double, slot int, boundary double, numCategories int")


@dataclass(frozen=True)
class Layout:
    """What the columns ``f0, f1, ...`` of the stored blocks hold: bins of numbers first, then category indices."""

    thresholds: tuple[tuple[float, ...], ...]   # of each numeric feature, ascending
    widths: tuple[int, ...]                     # values of each categorical feature; greater indices have no slot
    classes: int

    @property
    def names(self) -> list[str]:
        return [f"f{i}" for i in range(len(self.thresholds) + len(self.widths))]

    @property
    def types(self) -> dict[str, np.dtype]:
        """The smallest type that holds each column of a block."""
        most = [*(len(t) for t in self.thresholds), *self.widths, self.classes]
        return {name: np.min_scalar_type(n) for name, n in zip([*self.names, "label"], most)}

    def slot(self, feature: int) -> int:
        """The vector slot of a numeric feature, or the first one of a category's block."""
        numbers = len(self.thresholds)
        return feature if feature < numbers else numbers + sum(self.widths[:feature - numbers])


def candidate_thresholds(values: np.ndarray, bins: int, expected: int) -> tuple[float, ...]:
    """At most ``bins - 1`` thresholds halfway between neighbouring values, so that bins hold about equally many.

    As in MLlib, records that are missing from the expected number count as zeros.
    """
    found, counts = np.unique(values[values != 0], return_counts=True)
    zeros = expected - counts.sum()
    if zeros > 0:
        place = int(np.searchsorted(found, 0.0))
        found, counts = np.insert(found, place, 0.0), np.insert(counts, place, zeros)
    halfway = (found[:-1] + found[1:]) / 2
    if len(halfway) < bins:
        return tuple(halfway.tolist())
    chosen, stride = [], expected / bins
    target, seen = stride, np.cumsum(counts).tolist()
    for i, at in enumerate(halfway.tolist()):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(at)
            target += stride
    return tuple(chosen)


def impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of each row of class counts."""
    total, found = counts.sum(1), np.ones(len(counts))
    for c in range(counts.shape[1]):
        share = counts[:, c] / total
        found -= share * share
    return found


class BestSplits:
    """The best split found so far of each of several nodes, whose class counts are ``totals``."""

    def __init__(self, totals: np.ndarray, layout: Layout, least: int):
        self.totals, self.layout, self.least = totals.astype(np.float64), layout, least
        n = len(totals)
        self.impurity = impurity(self.totals)
        self.gain, self.feature, self.value = np.zeros(n), np.full(n, -1), np.zeros(n, np.int64)
        self.hot_left, self.on_left = np.zeros(n, bool), np.zeros_like(self.totals)

    def consider(self, feature: int, node: np.ndarray, value: np.ndarray, counts: np.ndarray) -> None:
        """Try all splits on a feature, from the class counts of each value in each node, in this order."""
        numbers, counts = len(self.layout.thresholds), counts.astype(np.float64)
        hot_left = np.zeros(len(node), bool)
        if feature < numbers:
            before = np.cumsum(self.totals, 0) - self.totals
            left = np.cumsum(counts, 0) - before[node]
        else:
            known = value < self.layout.widths[feature - numbers]
            node, value, counts = node[known], value[known], counts[known]
            left = self.totals[node] - counts
            # Of two classes, the side with fewer records of the second one is on the left.
            hot_left = left[:, 1] > counts[:, 1] if counts.shape[1] == 2 else np.zeros(len(node), bool)
            left = np.where(hot_left[:, None], counts, left)
        right = self.totals[node] - left
        n_left, n_right = left.sum(1), right.sum(1)
        valid = np.flatnonzero((n_left >= self.least) & (n_right >= self.least))
        if not len(valid):
            return
        node, value, left, hot_left, n_left, n_right = (a[valid] for a in (node, value, left, hot_left, n_left, n_right))
        total = n_left + n_right
        gain = self.impurity[node] - n_left / total * impurity(left) - n_right / total * impurity(right[valid])
        most = self.gain.copy()
        np.maximum.at(most, node, gain)
        better = np.flatnonzero((gain == most[node]) & (gain > self.gain[node]))[::-1]     # of equal ones the first stays
        at = node[better]
        self.gain[at], self.feature[at], self.value[at] = gain[better], feature, value[better]
        self.hot_left[at], self.on_left[at] = hot_left[better], left[better]


def tally(node: np.ndarray, value: np.ndarray, label: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and values that occur together, in order, with their records by class."""
    width = int(value.max()) + 1
    key = node * width + value
    size = (int(node.max()) + 1) * width
    if size <= 8 * len(key) + 10_000:
        pairs = np.flatnonzero(np.bincount(key, minlength=size))
        place = np.empty(size, np.int64)
        place[pairs] = np.arange(len(pairs))
        at = place[key]
    else:
        pairs, at = np.unique(key, return_inverse=True)
    counts = np.bincount(at * classes + label, minlength=len(pairs) * classes).reshape(-1, classes)
    return pairs // width, pairs % width, counts


def goes_left(values: np.ndarray, split_value: np.ndarray, numeric: np.ndarray, hot_left: np.ndarray) -> np.ndarray:
    return np.where(numeric, values <= split_value, (values == split_value) == hot_left)


def grow_part(features: list[np.ndarray], label: np.ndarray, layout: Layout, least: int, levels: int) -> dict[str, np.ndarray]:
    """The nodes below one node, level by level and then numbered in preorder; ``levels`` is the greatest depth."""
    numbers, classes = len(layout.thresholds), layout.classes
    node, rows = np.zeros(len(label), np.int64), np.arange(len(label))
    grown: list[tuple[BestSplits, np.ndarray]] = []
    totals = np.bincount(label, minlength=classes).reshape(1, -1)
    while len(totals):
        best = BestSplits(totals, layout, least)
        if len(grown) < levels:
            # Nodes of one class gain nothing by any split.
            mixed = (best.impurity > 0)[node]
            node, rows = node[mixed], rows[mixed]
            if len(rows):
                numbered, inner = np.unique(node, return_inverse=True)
                part = BestSplits(totals[numbered], layout, least)
                for f, values in enumerate(features):
                    part.consider(f, *tally(inner, values[rows], label[rows], classes))
                for name in ("gain", "feature", "value", "hot_left", "on_left"):
                    getattr(best, name)[numbered] = getattr(part, name)
        split = np.flatnonzero(best.gain > 0)
        grown.append((best, split))
        child = np.full(len(totals), -1)
        child[split] = 2 * np.arange(len(split))
        going = child[node] >= 0
        node, rows = node[going], rows[going]
        left = np.zeros(len(rows), bool)
        tested = best.feature[node]
        for f in np.unique(tested):
            at = np.flatnonzero(tested == f)
            left[at] = goes_left(features[f][rows[at]], best.value[node[at]], f < numbers, best.hot_left[node[at]])
        node = child[node] + ~left
        on_left = best.on_left[split]
        totals = np.stack([on_left, best.totals[split] - on_left], 1).reshape(-1, classes).astype(np.int64)
    return number_nodes(grown, layout)


def number_nodes(grown: list[tuple[BestSplits, np.ndarray]], layout: Layout) -> dict[str, np.ndarray]:
    """The nodes in preorder; one whose leaves all predict one label is a leaf."""
    sizes, leaf_label, inner = [], [], []
    for best, split in reversed(grown):
        label, size = best.totals.argmax(1), np.ones(len(best.totals), np.int64)
        one = label.copy()
        if len(split):
            below, below_size = leaf_label[-1].reshape(-1, 2), sizes[-1].reshape(-1, 2)
            merged = (below[:, 0] == below[:, 1]) & (below[:, 0] >= 0)
            one[split] = np.where(merged, below[:, 0], -1)
            size[split] = np.where(merged, 1, 1 + below_size.sum(1))
            split = split[~merged]
        sizes.append(size)
        leaf_label.append(one)
        inner.append(split)
    sizes, inner = sizes[::-1], inner[::-1]
    n = int(sizes[0][0])
    out = {"id": np.arange(n), "leftChild": np.full(n, -1), "rightChild": np.full(n, -1), "prediction": np.zeros(n), "impurity": np.zeros(n),
           "impurityStats": np.zeros((n, layout.classes)), "gain": np.full(n, -1.0), "slot": np.full(n, -1), "boundary": np.zeros(n),
           "numCategories": np.full(n, -1)}
    place = np.zeros(1, np.int64)                   # -1 for nodes below a leaf
    for level, (best, split) in enumerate(grown):
        kept = np.flatnonzero(place >= 0)
        at = place[kept]
        out["prediction"][at], out["impurity"][at] = best.totals[kept].argmax(1), best.impurity[kept]
        out["impurityStats"][at] = best.totals[kept]
        if not len(split):
            break
        here = np.intersect1d(inner[level], kept)
        at, pair = place[here], np.searchsorted(split, here)
        place = np.full(2 * len(split), -1)
        place[2 * pair] = at + 1
        place[2 * pair + 1] = at + 1 + sizes[level + 1][2 * pair]
        out["leftChild"][at], out["rightChild"][at], out["gain"][at] = place[2 * pair], place[2 * pair + 1], best.gain[here]
        out["slot"][at], out["boundary"][at], out["numCategories"][at] = split_columns(
            best.feature[here], best.value[here], best.hot_left[here], layout)
    return out


def split_columns(feature, value, hot_left, layout: Layout) -> tuple[list, list, list]:
    """Slot, threshold or value on the left, and number of categories of each split, as Spark stores them."""
    slots, boundaries, categories = [], [], []
    starts = [layout.slot(f) for f in range(len(layout.names))]
    for f, v, hot in zip(feature.tolist(), value.tolist(), hot_left.tolist()):
        numeric = f < len(layout.thresholds)
        slots.append(starts[f] if numeric else starts[f] + v)
        boundaries.append(layout.thresholds[f][v] if numeric else float(hot))
        categories.append(-1 if numeric else 2)
    return slots, boundaries, categories


@dataclass
class TopNode:
    """A node with very many records, or the place of a leaf or a part below such nodes."""

    depth: int
    counts: np.ndarray
    split: dict | None = None
    children: tuple[int, int] | None = None
    is_part: bool = False


@dataclass
class Top:
    """The upper nodes; parents come before their children."""

    layout: Layout
    nodes: list[TopNode] = field(default_factory=list)

    def route(self, features: list[np.ndarray]) -> np.ndarray:
        """The lowest of these nodes that each record comes to."""
        at = np.zeros(len(features[0]), np.int64)
        coming = {0: np.arange(len(at))}
        for i, node in enumerate(self.nodes):
            rows = coming.pop(i)
            at[rows] = i
            if node.children:
                s = node.split
                left = goes_left(features[s["feature"]][rows], s["value"], s["feature"] < len(self.layout.thresholds), s["hot_left"])
                coming |= zip(node.children, (rows[left], rows[~left]))
        return at


def batches_of(batches: Iterator[pa.RecordBatch], least: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """Joined batches of about ``least`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= least:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def columns_of(table: pa.Table, names) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def block_of(columns: dict[str, np.ndarray], layout: Layout) -> dict[str, bytes]:
    return {name: columns[name].astype(kind).tobytes() for name, kind in layout.types.items()}


def read_block(block: dict, layout: Layout) -> tuple[list[np.ndarray], np.ndarray]:
    """The features and the labels of a block's records."""
    *features, label = (np.frombuffer(block[name], kind).astype(np.int64) for name, kind in layout.types.items())
    return features, label


def blocks_in(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield read_block(batch.slice(i, 1).to_pylist()[0], layout)


def block_schema(layout: Layout) -> str:
    return ", ".join(f"{name} binary" for name in layout.types)


def store_binned(rows: DataFrame, numeric: list[str], categorical: list[str], label: str, layout: Layout) -> DataFrame:
    """The records as small numbers, stored in blocks of many records: ``f0, f1, ...`` and ``label``.

    The tree's upper levels each take a pass over all records, so these are kept in the form in which they are counted.
    """
    thresholds = [np.array(t) for t in layout.thresholds]

    def binned(batches):
        for table in batches_of(batches):
            columns = [np.searchsorted(t, table[n].to_numpy()) for n, t in zip(numeric, thresholds)]
            columns += [np.minimum(table[n].to_numpy(), width) for n, width in zip(categorical, layout.widths)]
            yield from pa.Table.from_pylist([block_of(dict(zip(layout.types, [*columns, table[label].to_numpy()])), layout)]).to_batches()

    path = new_work_dir(rows.sparkSession, "binned")
    rows.select(*numeric, *categorical, label).mapInArrow(binned, block_schema(layout)).write.parquet(path)
    return rows.sparkSession.read.schema(block_schema(layout)).parquet(path)


def class_sizes(blocks: DataFrame, layout: Layout) -> np.ndarray:
    """The number of records of each class."""
    def count(batches):
        for batch in batches:
            for stored in batch.column("label"):
                n = np.bincount(np.frombuffer(stored.as_py(), layout.types["label"]), minlength=layout.classes)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(layout.classes)), pa.array(n)], ["label", "n"])

    sizes = blocks.select("label").mapInArrow(count, "label bigint, n bigint").groupBy("label").agg(F.sum("n").alias("n"))
    found = {r["label"]: r["n"] for r in sizes.collect()}
    return np.array([found.get(c, 0) for c in range(layout.classes)], np.int64)


def grow_top(blocks: DataFrame, layout: Layout, least: int, levels: int, part_rows: int) -> Top:
    """Split nodes with more than ``part_rows`` records, one pass over all records for each level of them."""
    top = Top(layout, [TopNode(0, class_sizes(blocks, layout))])
    large = [0]
    while large := [i for i in large if top.nodes[i].counts.sum() > part_rows and top.nodes[i].depth < levels
                    and np.count_nonzero(top.nodes[i].counts) > 1]:
        found = {r["node"]: r for r in best_of_large(blocks, top, large, least).collect()}
        below = []
        for i in large:
            node, split = top.nodes[i], found.get(i)
            if split is None:
                continue
            on_left = np.array(split["on_left"]).astype(np.int64)
            node.split, node.children = split.asDict(), (len(top.nodes), len(top.nodes) + 1)
            top.nodes += [TopNode(node.depth + 1, on_left), TopNode(node.depth + 1, node.counts - on_left)]
            below += node.children
        large = below
    for node in top.nodes:
        node.is_part = (node.children is None and node.counts.sum() <= part_rows and node.depth < levels
                        and np.count_nonzero(node.counts) > 1)
    return top


def best_of_large(blocks: DataFrame, top: Top, large: list[int], least: int) -> DataFrame:
    """The best split of each of the nodes ``large``; nodes that no split improves are left out."""
    layout, names = top.layout, top.layout.names
    totals = {i: top.nodes[i].counts for i in large}

    def count(batches):
        for features, label in blocks_in(batches, layout):
            at = top.route(features)
            own = np.flatnonzero(np.isin(at, large))
            if not len(own):
                continue
            numbered, inner = np.unique(at[own], return_inverse=True)
            for f, values in enumerate(features):
                node, value, counts = tally(inner, values[own], label[own], layout.classes)
                pair, c = np.nonzero(counts)
                columns = (numbered[node[pair]], np.full(len(pair), f), value[pair], c)
                yield pa.RecordBatch.from_arrays([*(pa.array(a.astype(np.int32)) for a in columns), pa.array(counts[pair, c])],
                                                 ["node", "feature", "value", "label", "n"])

    def choose(key, table):
        best = BestSplits(totals[key[0].as_py()].reshape(1, -1), layout, least)
        feature, value, label, n = columns_of(table, ("feature", "value", "label", "n"))
        for f in range(len(names)):
            own = feature == f
            values, at = np.unique(value[own], return_inverse=True)
            counts = np.zeros((len(values), layout.classes), np.int64)
            counts[at, label[own]] = n[own]
            best.consider(f, np.zeros(len(values), np.int64), values, counts)
        found = [{"node": key[0].as_py(), "gain": float(best.gain[0]), "feature": int(best.feature[0]), "value": int(best.value[0]),
                  "hot_left": bool(best.hot_left[0]), "on_left": best.on_left[0].tolist()}] if best.gain[0] > 0 else []
        return pa.Table.from_pylist(found, pa.schema([("node", pa.int32()), ("gain", pa.float64()), ("feature", pa.int32()), ("value", pa.int32()),
                                                      ("hot_left", pa.bool_()), ("on_left", pa.list_(pa.float64()))]))

    return (blocks.mapInArrow(count, TALLY).groupBy("node", "feature", "value", "label").agg(F.sum("n").alias("n"))
            .groupBy("node").applyInArrow(choose, SPLIT))


def grow_parts(blocks: DataFrame, top: Top, least: int, levels: int) -> DataFrame:
    """The nodes of all parts, stored; each is numbered from 0 in its part."""
    layout, spark = top.layout, blocks.sparkSession
    parts = {i: n.depth for i, n in enumerate(top.nodes) if n.is_part}

    def dealt(batches):
        for features, label in blocks_in(batches, layout):
            at = top.route(features)
            order = np.argsort(at, kind="stable")
            found, starts = np.unique(at[order], return_index=True)
            for part, rows in zip(found.tolist(), np.split(order, starts[1:])):
                if part in parts:
                    block = block_of(dict(zip(layout.types, [a[rows] for a in (*features, label)])), layout)
                    yield from pa.Table.from_pylist([{"part": part} | block], dealt_schema).to_batches()

    def grown(key, table):
        part = key[0].as_py()
        *features, label = (np.frombuffer(b"".join(table[name].to_pylist()), kind).astype(np.int64) for name, kind in layout.types.items())
        found = grow_part(features, label, layout, least, levels - parts[part])
        n, stats = len(found["id"]), found.pop("impurityStats")
        found = {k: pa.array(v, pa.float64() if k in ("prediction", "impurity", "gain", "boundary") else pa.int32()) for k, v in found.items()}
        found["impurityStats"] = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * layout.classes, pa.int32()), pa.array(stats.ravel()))
        found["part"] = pa.array(np.full(n, part, np.int32))
        return pa.table({name: found[name] for name in order})

    dealt_schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in layout.types)])
    order = [x.split()[0] for x in PART.split(", ")]
    path = new_work_dir(spark, "tree-parts")
    # Blocks are small for what there is to do with them, so the number of tasks follows the parts and not the bytes.
    (blocks.mapInArrow(dealt, f"part int, {block_schema(layout)}").repartition(max(1, len(parts)), "part")
     .groupBy("part").applyInArrow(grown, PART).write.parquet(path))
    return spark.read.schema(PART).parquet(path)


def join_parts(top: Top, parts: DataFrame) -> DataFrame:
    """All nodes of the tree in preorder, in the columns that Spark saves trees with."""
    spark = parts.sparkSession
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    # A part of one node predicts one label and may be merged with its neighbour.
    one = {i: int(n.counts.argmax()) for i, n in enumerate(top.nodes) if n.children is None and sizes.get(i, 1) == 1}
    for i in range(len(top.nodes) - 1, -1, -1):
        children = top.nodes[i].children
        if children and children[0] in one and one[children[0]] == one.get(children[1]):
            one[i] = one[children[0]]
    rows, starts, at, waiting = [], [], 0, [(0, None)]
    while waiting:
        i, parent = waiting.pop()
        node = top.nodes[i]
        if parent is not None:
            rows[parent][3 if rows[parent][2] is not None else 2] = at
        if i not in one and node.is_part:
            starts.append((i, at))
            at += sizes[i]
            continue
        leaf, counts = i in one, node.counts.astype(float)
        split = (-1, 0.0, -1) if leaf else tuple(x[0] for x in split_columns(
            *(np.array([node.split[k]]) for k in ("feature", "value", "hot_left")), top.layout))
        rows.append([0, at, *((-1, -1) if leaf else (None, None)), float(counts.argmax()), float(impurity(counts.reshape(1, -1))[0]),
                     counts.tolist(), -1.0 if leaf else node.split["gain"], *split])
        if not leaf:
            waiting += [(node.children[1], len(rows) - 1), (node.children[0], len(rows) - 1)]
        at += 1
    placed = parts.join(F.broadcast(spark.createDataFrame(starts, "part int, start int")), "part")
    child = lambda c: F.when(F.col(c) < 0, F.col(c)).otherwise(F.col(c) + F.col("start")).alias(c)
    placed = placed.withColumns({"id": F.col("id") + F.col("start"), "leftChild": child("leftChild"), "rightChild": child("rightChild")}).drop("start")
    left = F.when(F.col("leftChild") < 0, F.array().cast("array<double>")).otherwise(F.array("boundary"))
    return placed.unionByName(spark.createDataFrame(rows, PART)).select(
        "id", "prediction", "impurity", "impurityStats", F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).cast("bigint").alias("rawCount"),
        "gain", "leftChild", "rightChild",
        F.struct(F.col("slot").alias("featureIndex"), left.alias("leftCategoriesOrThreshold"), "numCategories").alias("split"))


def sampled_numbers(numbers: DataFrame, n: int, wanted: int, seed: int) -> list[np.ndarray]:
    """The columns of about ``wanted`` of ``n`` records, or of all if there are fewer."""
    chosen = numbers
    if n > wanted:
        # RDD.sample draws the records that MLlib's own trees take their thresholds from.
        drawn = numbers._jdf.toJavaRDD().sample(False, wanted / n, seed)
        chosen = DataFrame(numbers.sparkSession._jsparkSession.createDataFrame(drawn, numbers._jdf.schema()), numbers.sparkSession)
    return columns_of(chosen.toArrow(), numbers.columns)


def grow_tree(rows: DataFrame, numbers: DataFrame, n: int, categorical: list[str], label: str, widths: tuple[int, ...], classes: int,
              path: str, least: int = 1, levels: int = 30, bins: int = 32, seed: int = 42, part_rows: int = PART_ROWS) -> None:
    """Fit a tree on ``n`` records of numeric columns, category indices and class ids, and store its nodes at ``path``.

    ``numbers`` has the numeric columns of the same records alone, which are there before categories are looked up.
    """
    wanted, numeric = max(bins * bins, SAMPLE_ROWS), numbers.columns
    sampled = sampled_numbers(numbers, n, wanted, seed) if numeric else []
    layout = Layout(tuple(candidate_thresholds(v, min(bins, n), min(n, wanted)) for v in sampled), tuple(widths), classes)
    binned = store_binned(rows, numeric, categorical, label, layout)
    top = grow_top(binned, layout, least, levels, part_rows)
    join_parts(top, grow_parts(binned, top, least, levels)).write.parquet(path)
