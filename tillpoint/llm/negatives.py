"""Hard negatives for contrastive training: items of other labels that score nearly as high as a positive.

An anchor is a query.  Its positives are the best-scoring items of its own label; a hard negative of a positive is
an item of another label whose score lies in a window below the positive's.  Scores are inner products of
fixed-point vectors, so they are whole numbers, the same in every run, and ties are true ties.

Anchors are joined by a minimum spanning tree.  Between two anchors a score changes by at most their distance times
the item's norm, so the scores at a parent bound those at its children, and theirs bound the next ones.  Only items
whose bounds reach into the wanted window are scored again.

Items and anchors are dealt into blocks of bounded size, and one pair of blocks is one row: an item block keeps the
best few rows per anchor and window, which is all that is shuffled.  All anchors meet all items, so the work grows with
the number of anchors times that of items.

Rows take no part without an id or a label, with a null or empty vector, with a null or non-finite component, or with
one so large that scores would not be exact.  Scores exist between vectors of equal length only.  A row that repeats
another entirely counts once; others that share an id are items of their own, but never each other's positives.
An anchor without other items of its label gives no rows, as does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import cut_lineage

POSITIVES, NEGATIVES = 5, 3
#: A negative's score in percent of the positive's.
WINDOW = (50, 95)
#: Steps that a component of 1 is divided into.
SCALE = 256
ITEM_BLOCK, ANCHOR_BLOCK = 8192, 2048


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of each row of ``x`` in a minimum spanning tree, and the distance to it.  Row 0 has the parent -1."""
    n = len(x)
    parent, edge = np.full(n, -1), np.zeros(n)
    squares = (x * x).sum(axis=1)
    nearest, by, waiting = np.full(n, np.inf), np.zeros(n, int), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        waiting[at] = False
        away = np.maximum(squares + squares[at] - 2 * (x @ x[at]), 0)
        closer = waiting & (away < nearest)
        nearest[closer], by[closer] = away[closer], at
        at = int(np.where(waiting, nearest, np.inf).argmin())
        parent[at], edge[at] = by[at], np.sqrt(nearest[at])
    return parent, edge


def walk_order(parent: np.ndarray) -> list[tuple[int, bool]]:
    """Nodes from the root down, each with whether its parent's bounds are needed no more.

    The child with most nodes below comes last, so few nodes wait for others at any time.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, p in enumerate(parent.tolist()):
        if p >= 0:
            children[p].append(node)
    down = [int(np.flatnonzero(parent < 0)[0])]
    for node in down:
        down += children[node]
    below = np.ones(len(parent), int)
    for node in reversed(down[1:]):
        below[parent[node]] += below[node]
    order, waiting = [], [(down[0], False)]
    while waiting:
        node, last = waiting.pop()
        order.append((node, last))
        inner = sorted(children[node], key=lambda c: -below[c])
        waiting += [(c, i == 0) for i, c in enumerate(inner)]
    return order


def tree_scores(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, items: np.ndarray,
                wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor, items, their scores)`` for the items that ``wanted(anchor, least, most)`` picks by their bounds."""
    norms = np.sqrt((items * items).sum(axis=1)) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    inner = set(parent.tolist())
    for node, last in walk_order(parent):
        if parent[node] < 0:
            least, most = np.full(len(items), -np.inf), np.full(len(items), np.inf)
        else:
            above = bounds.pop(parent[node]) if last else bounds[parent[node]]
            reach = edge[node] * norms + 1e-3
            least, most = above[0] - reach, above[1] + reach
        at = np.flatnonzero(wanted(node, least, most))
        if 8 * len(at) > len(items):  # reading all rows in a row beats picking out many
            least = most = items @ anchors[node]
            scores = least[at]
        else:
            scores = items[at] @ anchors[node]
            least[at] = most[at] = scores
        if node in inner:
            bounds[node] = least, most
        yield node, at, scores


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest scores, largest first, equal ones by place."""
    if len(scores) > 4 * n:
        at = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return at[np.argsort(-scores[at], kind="stable")[:n]]
    return np.argsort(-scores, kind="stable")[:n]


def _vectors(rows: pa.StructArray) -> np.ndarray:
    lists = rows.field("x")
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _packed(rows: DataFrame, block: int, name: str) -> DataFrame:
    """``rows`` in blocks: ``size``, ``name``, the number of blocks, and an array in the order of ids that holds no row twice."""
    # one row per length of vectors
    parts = rows.groupBy("size").agg(F.ceil(F.count("*") / block).cast("int").alias(f"{name}_blocks"))
    dealt = rows.join(F.broadcast(parts), "size").withColumn(name, F.pmod(F.xxhash64("id", "label", "x"), f"{name}_blocks").cast("int"))
    return cut_lineage(dealt.groupBy("size", name, f"{name}_blocks").agg(
        F.array_sort(F.collect_set(F.struct("id", "label", "x"))).alias(f"{name}s")))


def _planted(groups: DataFrame) -> DataFrame:
    """``groups`` with the spanning tree of each."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [spanning_tree(_vectors(rows.values)) for rows in batch.column("anchors")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t[0] for t in trees], pa.list_(pa.int32())), pa.array([t[1] for t in trees], pa.list_(pa.float64()))],
                names=[*batch.schema.names, "parent", "edge"])

    kind = groups.schema["anchors"].dataType.simpleString()
    return cut_lineage(groups.mapInArrow(
        plant, f"size int, anchor int, anchor_blocks int, anchors {kind}, parent array<int>, edge array<double>"))


def _met(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of items with vectors as long, each pair in a place of its own."""
    on = ["size", "anchor", "item"]
    of_groups, of_items = (df.select("size", f"{c}_blocks").distinct() for df, c in ((groups, "anchor"), (items, "item")))
    units = of_groups.join(F.broadcast(of_items), "size").agg(F.sum(F.col("anchor_blocks") * F.col("item_blocks"))).first()[0] or 1

    def copied(rows: DataFrame, blocks: DataFrame, c: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.col(f"{c}_blocks") - 1)).alias(c)
        return rows.join(F.broadcast(blocks), "size").select(*(x for x in rows.columns if not x.endswith("_blocks")), each).repartition(2 * units, *on)

    return copied(groups, of_items, "item").join(copied(items, of_groups, "anchor"), on)


def _same_label(anchors: pa.StructArray, items: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the labels of both, equal where the labels are."""
    codes = pa.concat_arrays([anchors.field("label"), items.field("label")]).dictionary_encode().indices.to_numpy()
    return codes[:len(anchors)], codes[len(anchors):]


def positives(groups: DataFrame, items: DataFrame, n: int = POSITIVES) -> DataFrame:
    """``(size, anchor, at, anchor_id, positive_id, score)``: the ``n`` best items of each anchor's label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                anchors, rows = batch.column("anchors")[r].values, batch.column("items")[r].values
                parent, edge = (batch.column(c)[r].values.to_numpy() for c in ("parent", "edge"))
                ids, item_ids = anchors.field("id").to_numpy(), rows.field("id").to_numpy()
                labels, item_labels = _same_label(anchors, rows)

                def wanted(node: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    mine = (item_labels == labels[node]) & (item_ids != ids[node])
                    low = least[mine]
                    # at least n items reach the n-th largest lower bound
                    return mine & (most >= np.partition(low, -n)[-n]) if len(low) > n else mine

                found = [(node, at[top], scores[top]) for node, at, scores in tree_scores(_vectors(anchors), parent, edge, _vectors(rows), wanted)
                         for top in [best(scores, n)]]
                node = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(len(node), batch.column(c)[r].as_py()), pa.int32()) for c in ("size", "anchor")), pa.array(node, pa.int32()), pa.array(ids[node]),
                     pa.array(item_ids[np.concatenate([f[1] for f in found])]), pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))],
                    names=["size", "anchor", "at", "anchor_id", "positive_id", "score"])

    best_first = Window.partitionBy("size", "anchor", "at").orderBy(F.desc("score"), "positive_id")
    return (_met(groups, items).mapInArrow(search, "size int, anchor int, at int, anchor_id long, positive_id long, score long")
            .withColumn("_n", F.row_number().over(best_first)).where(F.col("_n") <= n).drop("_n"))


def _negatives(groups: DataFrame, items: DataFrame, n: int, window: tuple[int, int]) -> DataFrame:
    """``(size, anchor, at, score, rank, negative_id, negative_score)``: the ``n`` best in the window below each ``score``.

    ``groups`` has ``scores``, an array per block of ``at`` and the scores of this anchor's positives.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                anchors, rows = batch.column("anchors")[r].values, batch.column("items")[r].values
                parent, edge = (batch.column(c)[r].values.to_numpy() for c in ("parent", "edge"))
                labels, item_labels = _same_label(anchors, rows)
                item_ids = rows.field("id").to_numpy()
                asked = {s["at"]: sorted(s["scores"]) for s in batch.column("scores")[r].as_py()}

                def wanted(node: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    scores = asked.get(node)
                    if not scores:
                        return np.zeros(len(rows), bool)
                    return (item_labels != labels[node]) & (100 * most >= window[0] * scores[0]) & (100 * least <= window[1] * scores[-1])

                out: list[tuple[int, int, int, int]] = []
                for node, at, scores in tree_scores(_vectors(anchors), parent, edge, _vectors(rows), wanted):
                    for score in asked.get(node, []):
                        inside = np.flatnonzero((100 * scores >= window[0] * score) & (100 * scores <= window[1] * score))
                        out += [(node, score, item_ids[at[i]], int(scores[i])) for i in inside[best(scores[inside], n)]]
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([batch.column(c)[r].as_py()] * len(out), pa.int32()) for c in ("size", "anchor")), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=["size", "anchor", "at", "score", "negative_id", "negative_score"])

    best_first = Window.partitionBy("size", "anchor", "at", "score").orderBy(F.desc("negative_score"), "negative_id")
    return (_met(groups, items)
            .mapInArrow(search, "size int, anchor int, at int, score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` over ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says which rows are searched for.
    Higher scores come first, equal ones by smaller id.
    """
    exact = F.sqrt(F.lit(float(1 << 52)) / F.greatest(F.size("embedding"), F.lit(1)))
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) * scale < exact), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.size("embedding").alias("size"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"), is_anchor.alias("is_anchor"))
    items = _packed(rows, ITEM_BLOCK, "item")
    groups = _planted(_packed(rows.where("is_anchor"), ANCHOR_BLOCK, "anchor"))
    found = cut_lineage(positives(groups, items, n_positives))
    scores = (found.groupBy("size", "anchor", "at").agg(F.collect_set("score").alias("scores"))
              .groupBy("size", "anchor").agg(F.collect_list(F.struct("at", "scores")).alias("scores")))
    negatives = _negatives(groups.join(scores, ["size", "anchor"]), items, n_negatives, window)
    return found.join(negatives, ["size", "anchor", "at", "score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score")
