"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint holds the majority vote of the 64-bit hashes of a text's word shingles.  To find all pairs
within ``radius`` differing bits, every bit gets a vector of ``radius + 1`` bits, and every non-zero such
vector ``v`` gives one table whose mask keeps the bits with an odd inner product with ``v``.  The vectors
of any ``radius`` bits span less than the whole space, so some ``v`` is orthogonal to all of them: in that
table the pair has equal keys.  No pair within the radius is missed (covering LSH, Pagh 2016).

Equal fingerprints are one node from the start.  A bucket of many fingerprints is compared in pairs of
blocks, each a row of its own, so no task holds a whole bucket; each comparison hands on a spanning
forest of its links, not all pairs.

Null and empty texts have fingerprint zero and are linked like any other.  Further columns may have any name and type.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm import words
from tillpoint.llm.components import connected_components, local_roots
from tillpoint.llm.inputs import read_table, row_key
from tillpoint.session import cut_lineage

SHINGLE_WORDS = 4
RADIUS = 4
BLOCK = 256
#: Shingles hashed at once.
AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of an ASCII-lower-cased text: a bit is set where over half of all shingle hashes have it.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = text.split()
    if not found:
        return 0
    joined = b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    n = max(1, len(found) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, n, AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[i:i + AT_ONCE], ends[i:i + AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` is the fingerprint as a signed long.  A null text counts as empty."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text, shingle) for _, part in words.slices(batch.column(1))
                   for text in pc.ascii_lower(part).cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(hashed, schema)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks, as signed longs; any ``radius`` bits all lie outside one of them."""
    size = 1 << radius + 1
    vectors = [1 + i % (size - 1) for i in range(bits)]
    masks = [sum(1 << i for i, a in enumerate(vectors) if (a & v).bit_count() & 1) for v in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs ``fp`` of ``nodes`` that join all within ``radius`` bits.

    Links stay inside groups that differences of at most ``radius`` bits join, and join each such group whole.
    """
    keys = F.array(*(F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(covering_masks(radius))))
    rows = nodes.select("fp", F.explode(keys).alias("k")).select("fp", "k.t", "k.key")
    shared = rows.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    units = (rows.join(shared.repartition("key", "n"), ["t", "key"])
             .withColumn("block", F.pmod(F.xxhash64("fp"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("t", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list("fp").alias("fps")))
    schema = "a long, b long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            out: list[tuple[np.ndarray, np.ndarray]] = [(flat[:0], flat[:0])]
            for start, end in zip(offsets, offsets[1:]):
                fps = np.sort(flat[start:end])
                a, b = np.nonzero(np.bitwise_count((fps[:, None] ^ fps[None, :]).view(np.uint64)) <= radius)
                root = local_roots(a, b, len(fps))
                linked = np.flatnonzero(root != np.arange(len(fps)))
                out.append((fps[linked], fps[root[linked]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["a", "b"])

    return units.select("fps").mapInArrow(compare, schema).distinct()


def near_duplicates(docs: DataFrame, *, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, fp, component_id)`` per row: the least id reachable over fingerprints within ``radius`` bits.

    Repeated rows, rows that share an id and texts without words are linked like any others.  Null ids
    take part; a component holds a null id only where it has no other.
    """
    prints = cut_lineage(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    rooted = connected_components(near_links(nodes.select("fp"), radius))
    nodes = nodes.join(rooted.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = nodes.select("fp", "root").join(least.repartition("root", "component_id"), "root").select("fp", "component_id")
    return prints.join(named.repartition("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at 4-word shingles and 4 bits."""
    return (near_duplicates(read_table(spark, sf_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the least id, or any where no row of the group has an id."""
    keyed = docs.select(row_key().alias("_key"), F.struct("*").alias("_row"))
    kept = (near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
            .where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct())
    sortable = [F.col("_row")[f.name] for f in docs.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    first = Window.partitionBy("_key").orderBy(*sortable)
    return (keyed.join(kept, F.col("_key") == F.col("_kept"), "left_semi")
            .withColumn("_n", F.row_number().over(first)).where("_n = 1").select("_row.*"))
