"""Packing of tokenised documents into training sequences: bounded-space online best-fit.

A piece goes to the open sequence with the least free space that still holds it.  Open sequences are
kept in a bitset with one bit per amount of free space, so finding that sequence takes one bit operation.
The number of open sequences is fixed: when another one has to open, the fullest closes first.

Null and empty texts are documents of the end id alone.  Only documents longer than a sequence are cut.
Rows that share an id are packed separately, each with its own pieces.  An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm import words
from tillpoint.llm.inputs import read_table
from tillpoint.llm.records import with_end

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1 << 16


class BestFit:
    """Places lengths one by one; holds at most ``most_open`` unfinished sequences."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit f is set while an open sequence has f free tokens
        self.open: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_sequences = 0

    def _take(self, free: int) -> int:
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` tokens (1 to the capacity)."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        if free > length:
            if self.n_open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.free |= 1 << free - length
            self.open[free - length].append(sequence)
            self.n_open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, *, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` tokens: one row per piece.

    ``with_ids`` adds the piece's ids themselves as ``token_ids``.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType())]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
                          + [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words.json_tokenizer(tokenizer)
        for batch in batches:
            for first, ids, offsets in encoder.encode_texts(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                n = np.diff(offsets)
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = words.spread(np.zeros(len(n), np.int64), pieces)
                start = piece * capacity
                length = np.minimum(capacity, n[row] - start)
                wide, at = ids.astype("<u4"), offsets[row] + start
                crcs = [zlib.crc32(wide[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [batch.column(0).take(pa.array(first + row)), pa.array(piece, pa.int32()), pa.array(start),
                           pa.array(length), pa.array(crcs, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()),
                                                            pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


def pack(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Every task packs the pieces of one partition, the longest first.  Partitions are left to Spark's
    sizing, so that they are few and large: only a partition's last open sequences stay part empty.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, most_open)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base + placed[:, 0]), pa.array(placed[:, 1])],
                                             names=schema.names)

    return (pieces.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32").mapInArrow(place, schema))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    return _packed(read_table(spark, sf_dir, "documents"), with_ids=False)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``packed_pieces`` over given documents, with each piece's ``token_ids``: the packed sequences themselves."""
    return _packed(docs, with_ids=True)


def _packed(docs: DataFrame, with_ids: bool) -> DataFrame:
    return pack(token_pieces(docs, tokenizer=words.tokenizer_file("word_bpe_49k.json"), end_id=0, with_ids=with_ids))
