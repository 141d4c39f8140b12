"""Repeated passages: content-defined chunks of lines that occur more than once in the corpus.

Web texts often hold whole paragraphs on one line, so sentences and clauses within a line count as lines too: a passage
of 50 words then has several, also if its first or last sentence was changed.  A rolling
hash runs over the hashes of ``RUN`` consecutive lines; where it is the least of ``REACH`` neighbours, a chunk
begins.  These boundaries depend on nearby lines alone, so a passage gets the same ones wherever it stands,
and one of ``RUN + REACH - 1`` lines always has a boundary.

Chunks whose hash occurs again are compared with the first occurrence, the one with the least document id
and position, byte by byte, and grown in both directions for as long as lines agree.  What reaches
``LEAST_WORDS`` words is cut; the first occurrence always stays.

Null and empty texts stay as they are, as do texts with nothing to cut.  Rows that share an id count as one
document: the same passage at the same place in them stays.  Rows without an id are told apart by their text and come
after all others.  Further columns may have any name and type.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm import words
from tillpoint.llm.inputs import read_table, stored

RUN, REACH = 2, 3
LEAST_WORDS = 30
#: Lines on either side of a chunk that may belong to its passage without a chunk of their own.
AROUND = RUN + REACH
LINE = re.compile(r"[^.!?,;:\n]*[.!?,;:\n]+\s*|[^.!?,;:\n]+")


def chunk_starts(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks begin, and the rolling hash there."""
    each = np.array([xxhash.xxh64_intdigest(line.strip()) for line in lines], np.uint64)
    n = len(each) - RUN + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolling = np.zeros(n, np.uint64)
    for i in range(RUN):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
        rolling ^= rolling >> np.uint64(31)
    reach = min(REACH, n)
    windows = np.lib.stride_tricks.sliding_window_view(rolling, reach)
    at = np.unique(windows.argmin(axis=1) + np.arange(n - reach + 1))
    return at, rolling[at].view(np.int64)


def _with_id(docs: DataFrame, name: str, *others: tuple[str, T.DataType]) -> T.StructType:
    """The document id as ``name``, and other fields."""
    return T.StructType([T.StructField(name, docs.schema["id"].dataType), *(T.StructField(*o) for o in others)])


def _chunks(docs: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in words.slices(batch.column("text")):
                starts = [chunk_starts(LINE.findall(text)) for text in part.to_pylist()]
                row = np.repeat(np.arange(first, first + len(part)), [len(at) for at, _ in starts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(np.concatenate([at for at, _ in starts]), pa.int32()),
                     pa.array(np.concatenate([h for _, h in starts]))], names=["id", "at", "hash"])

    return docs.select("id", "text").mapInArrow(found, _with_id(docs, "id", ("at", T.IntegerType()), ("hash", T.LongType())))


def _repeats(chunks: DataFrame) -> DataFrame:
    """Stretches ``first`` to ``last`` of a document whose chunks all occur ``shift`` lines further on in ``ref``."""
    again = (chunks.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("ref"), F.count("*").alias("n")).where("n > 1")
             .select("hash", F.col("ref.id").alias("ref"), F.col("ref.at").alias("ref_at")))
    hits = (chunks.join(again.repartition("hash", "ref_at"), "hash")
            .where(~(F.col("id").eqNullSafe(F.col("ref")) & (F.col("at") == F.col("ref_at"))))
            .select("id", "at", "ref", (F.col("ref_at") - F.col("at")).alias("shift")))
    line = Window.partitionBy("id", "ref", "shift").orderBy("at")
    new = F.coalesce(F.col("at") - F.lag("at").over(line) > AROUND, F.lit(True)).cast("int")
    return (hits.withColumn("new", new).withColumn("part", F.sum("new").over(line))
            .groupBy("id", "ref", "shift", "part")
            .agg(F.min("at").alias("first"), (F.max("at") + RUN).alias("last")).drop("part"))


def _quoted(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The lines that ``asked`` (``ref``, ``start``, ``end``) names, as ``lines``."""
    per_document = asked.groupBy("ref").agg(F.collect_list(F.struct("start", "end")).alias("asked"))

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"row": [], "start": [], "end": [], "lines": []}
            for row, asked in enumerate(batch.column("asked").to_pylist()):
                if asked:
                    lines = LINE.findall(batch.column("text")[row].as_py() or "")
                    for a in asked:
                        out["row"].append(row)
                        out["start"].append(a["start"])
                        out["end"].append(a["end"])
                        out["lines"].append([x.strip() for x in lines[max(a["start"], 0):a["end"]]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(out["row"], pa.int64())), pa.array(out["start"], pa.int32()),
                 pa.array(out["end"], pa.int32()), pa.array(out["lines"], pa.list_(pa.string()))], names=["ref", "start", "end", "lines"])

    joined = docs.join(per_document.withColumnRenamed("ref", "id"), "id", "left")
    return joined.mapInArrow(quote, _with_id(docs, "ref", ("start", T.IntegerType()), ("end", T.IntegerType()), ("lines", T.ArrayType(T.StringType()))))


def cut(text: str, spans: list[dict]) -> tuple[str, int]:
    """``text`` without the lines that equal the quoted ones around each span, and how many words that takes away."""
    lines = LINE.findall(text)
    gone = np.zeros(len(lines), bool)
    for span in spans:
        base = max(span["first"] + span["shift"] - AROUND, 0) - span["shift"]  # this text's line for the first quoted one
        same = [0 <= base + i < len(lines) and lines[base + i].strip() == line for i, line in enumerate(span["lines"])]
        start = None
        for i, equal in enumerate([*same, False]):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start >= RUN and sum(len(x.split()) for x in span["lines"][start:i]) >= LEAST_WORDS:
                    gone[base + start:base + i] = True
                start = None
    if not gone.any():
        return text, 0
    return "".join(x for x, g in zip(lines, gone) if not g), sum(len(x.split()) for x, g in zip(lines, gone) if g)


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, the row of ``docs`` as it was, with the new ``text`` and ``words_cut``."""
    missing = F.col(id_col).isNull()
    docs = docs.select(F.struct(missing.alias("missing"), F.col(id_col).alias("id"), F.when(missing, F.xxhash64(text_col)).alias("text")).alias("id"),
                       F.col(text_col).alias("text"), F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != text_col)).alias("row"))
    repeats = _repeats(stored(_chunks(docs), "chunks"))
    repeats = stored(repeats.withColumn("start", F.col("first") + F.col("shift") - AROUND)
                     .withColumn("end", F.col("last") + F.col("shift") + AROUND), "repeats")
    quoted = _quoted(docs, repeats.select("ref", "start", "end").distinct())
    spans = (repeats.join(quoted, ["ref", "start", "end"]).groupBy("id")
             .agg(F.collect_list(F.struct("first", "shift", "lines")).alias("spans")))
    joined = docs.join(spans, "id", "left")

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, taken = batch.column("text").to_pylist(), [0] * batch.num_rows
            for i, spans in enumerate(batch.column("spans")):
                if spans.is_valid and texts[i]:
                    texts[i], taken[i] = cut(texts[i], spans.as_py())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(taken, pa.int64())],
                                             names=["row", "text", "words_cut"])

    return joined.mapInArrow(trim, T.StructType([docs.schema["row"], T.StructField("text", T.StringType()), T.StructField("words_cut", T.LongType())]))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the words cut from it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("row.doc_id", "text", "words_cut")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with repeated passages cut and ``n_chars`` brought up to date.

    A document of which nothing is left was a copy, and goes.
    """
    rows = drop_repeated_passages(docs).where(~((F.col("words_cut") > 0) & (F.trim("text") == "")))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("words_cut") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return rows.select(*((new[c].cast(docs.schema[c].dataType) if new.get(c) is not None else F.col("row")[c]).alias(c) for c in docs.columns))
