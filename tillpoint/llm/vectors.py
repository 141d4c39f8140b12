"""Near-duplicate embeddings: all pairs over a cosine threshold, by matrix products of blocks of vectors.

Vectors of one label are dealt into blocks around pivots.  Every two blocks of a label are compared in full, unless
their centres are further apart than both radii and the distance that belongs to the threshold, so no pair is ever
missed.  Products are taken in single precision first; rows with a value too near to the threshold to tell are
taken again in double precision.

A block has a bounded size.  Tasks read the blocks that they compare from the stored table, so that pairs of blocks,
whose number grows with the square of a label's vectors, are neither shuffled nor kept.

Equal vectors are one vector with a count from the start.

Vectors link only within equal labels and lengths.  A null label, and a vector that is null, empty, zero, or
has null or non-finite components, link with nothing.  Rows that repeat an id and vector count as copies.  Rows may
share an id or have none: every row is linked by its own vector, and a group without any id is named by null.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components, local_roots
from tillpoint.llm.inputs import read_table
from tillpoint.session import cut_lineage

COSINE = 0.93
#: The most numbers that the vectors of a block hold together.
BLOCK_VALUES = 1 << 18
#: The most pivots that vectors are dealt by.  They decide which vectors share a block, not what is compared.
MOST_PIVOTS = 2048
#: Blocks that a task reads from either side; more where the table would have over ``MOST_PARTS`` parts.
PART_BLOCKS, MOST_PARTS = 4, 256
#: Rows of a block that are compared at once.
STRIP = 512
#: Rounding in distances that come from dot products.
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares neither overflow nor vanish
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def linked_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ``(i, j)`` with a cosine of unit vectors ``x[i]`` and ``y[j]`` of at least ``cosine``, some rows at a time."""
    rough_x, rough_y = x.astype(np.float32), y.astype(np.float32)
    rounding = (x.shape[1] + 2) * float(np.finfo(np.float32).eps)
    for start in range(0, len(x), STRIP):
        rough = rough_x[start:start + STRIP] @ rough_y.T
        near = rough >= cosine - rounding
        if near.any():
            unsure = np.flatnonzero((near & (rough <= cosine + rounding)).any(axis=1))
            near[unsure] = x[start + unsure] @ y.T >= cosine
            i, j = np.nonzero(near)
            yield i + start, j


def _matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (``label``, ``size``, ``rep``, ``n``, ``vector``) in blocks, each with its centre and radius."""
    kind = rows.schema["vector"].dataType.simpleString()
    wanted = min(MOST_PIVOTS, (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_VALUES + 1)
    pivots: dict[tuple[str, int], list[list[float]]] = {}
    for r in rows.orderBy(F.xxhash64("vector"), "vector").limit(wanted).select("label", "size", "vector").collect():
        pivots.setdefault((r["label"], r["size"]), []).append(r["vector"])
    centres = {k: unit(np.array(v, np.float64)) for k, v in pivots.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()))
            cell = np.zeros(len(keys), np.int64)
            for key in set(keys) & centres.keys():
                at = np.flatnonzero([k == key for k in keys])
                cell[at] = (unit(_matrix(batch.column("vector").take(pa.array(at)), key[1])) @ centres[key].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

    dealt = rows.mapInArrow(nearest, f"label string, size int, rep long, n long, vector {kind}, cell long")
    cells = cut_lineage(dealt.groupBy("label", "size", "cell").agg(F.ceil(F.sum("size") / BLOCK_VALUES).cast("int").alias("parts")))
    grouped = (dealt.join(F.broadcast(cells), ["label", "size", "cell"])
               .groupBy("label", "size", "cell", F.pmod(F.xxhash64("rep"), "parts").alias("part"))
               .agg(F.collect_list("rep").alias("reps"), F.collect_list("n").alias("ns"), F.flatten(F.collect_list("vector")).alias("x"))
               .withColumn("block", F.concat_ws("/", "cell", "part")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre, radius = [], []
            for x, size in zip(batch.column("x"), batch.column("size").to_pylist()):
                x = unit(x.values.to_numpy().astype(np.float64).reshape(-1, size))
                centre.append(x[0])
                radius.append(float(np.sqrt(max(2 - 2 * (x @ x[0]).min(), 0))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(centre, pa.list_(pa.float64())), pa.array(radius, pa.float64())],
                                             names=[*batch.schema.names, "centre", "radius"])

    return cut_lineage(grouped.select("label", "size", "block", "reps", "ns", "x").mapInArrow(
        measured, f"label string, size int, block string, reps array<long>, ns array<long>, x {kind}, centre array<double>, radius double"))


def _compared(blocks: DataFrame, cosine: float) -> DataFrame:
    """``(a, b, n)``: ``n`` vectors linked with representative ``a`` in one pair of blocks, ``b`` joined with it."""
    blocks = blocks.coalesce(min(MOST_PARTS, blocks.count() // PART_BLOCKS + 1))
    other = blocks.select(*(F.col(c).alias(f"{c}_2") for c in blocks.columns))
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "centre_2", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    # this kind of join reads parts of both sides in each task and shuffles nothing
    units = blocks.join(other.hint("shuffle_replicate_nl"), (F.col("label") == F.col("label_2")) & (F.col("size") == F.col("size_2"))
                        & (F.col("block") <= F.col("block_2"))
                        & (apart <= F.col("radius") + F.col("radius_2") + (2 - 2 * cosine) ** 0.5 + SLACK))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = lambda c: batch.column(c)[r]
                size, same = get("size").as_py(), get("block").as_py() == get("block_2").as_py()
                (x, reps, ns), (y, reps_2, ns_2) = [
                    (unit(get("x" + s).values.to_numpy().astype(np.float64).reshape(-1, size)), get("reps" + s).values.to_numpy(),
                     get("ns" + s).values.to_numpy()) for s in ("", "_2")]
                ids = reps if same else np.concatenate([reps, reps_2])
                n, root = np.zeros(len(ids)), np.arange(len(ids))
                for i, j in linked_pairs(x, y, cosine):
                    if same:
                        i, j = i[i != j], j[i != j]
                        n += np.bincount(i, ns[j], minlength=len(ids))
                    else:
                        n += np.concatenate([np.bincount(i, ns_2[j], minlength=len(reps)), np.bincount(j, ns[i], minlength=len(reps_2))])
                        j = j + len(reps)
                    root = local_roots(root[i], root[j], len(ids))[root]
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[root[at]]), pa.array(n[at].astype(np.int64))], names=["a", "b", "n"])

    columns = [c + s for s in ("", "_2") for c in ("block", "reps", "ns", "x")]
    return cut_lineage(units.select("size", *columns).mapInArrow(compare, "a long, b long, n long"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row of ``vectors`` (``vec_id``, ``embedding``, ``label``)."""
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    odd = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast(kind).alias("vector"))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    # two hashes stand for label and vector where rows are joined, so that vectors are not shuffled again
    key = {f"h{seed}": F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(seed), "label", "vector")) for seed in (1, 2)}
    # ids may be missing or shared, so the distinct vectors are numbered
    reps = cut_lineage(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
                       .withColumn("rep", F.monotonically_increasing_id()))
    found = _compared(_blocks(reps.select("label", F.size("vector").alias("size"), "rep", "n", "vector")), cosine)
    links = found.groupBy("a").agg(F.sum("n").alias("links"))
    roots = connected_components(found.select("a", "b"))
    members = cut_lineage(reps.select("rep", "first_id", "n", *(c.alias(h) for h, c in key.items()))
                          .join(roots.withColumnRenamed("node", "rep"), "rep", "left").join(links.withColumnRenamed("a", "rep"), "rep", "left")
                          .select("h1", "h2", F.coalesce("root", "rep").alias("root"), "first_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(least.repartition("root", "component_id"), "root").select("h1", "h2", "n_links", "component_id")
    return (rows.select("vec_id", *(c.alias(h) for h, c in key.items())).join(named.repartition("h1", "n_links"), ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.93; the least id of a group is kept."""
    return (near_vectors(read_table(spark, sf_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
