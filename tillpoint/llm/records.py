"""Token ids in length-delimited binary records, with a separate offset index for shuffled reads.

Each record is framed as

    length (8 bytes) | masked CRC-32C of the length (4) | payload | masked CRC-32C of the payload (4)

all little-endian, which is the framing that TFRecord readers know.  The payload holds a document's ids
as 2-byte unsigned integers where the vocabulary fits, else as 4-byte ones.

Documents are range-sorted by id, and each task writes one file under a name of its own.  The index, a
Parquet table, is what commits them: a repeated or speculative task leaves a file that no index row names.
Null texts are empty documents: they get a record with the end id alone.  Rows that share an id keep
records of their own, in the order of their texts; rows with a null id come first.  An empty table gives
an empty index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm import words
from tillpoint.llm.inputs import read_table
from tillpoint.session import scratch_path

HEADER = 12
BLOCK = 64


def _crc_table() -> np.ndarray:
    """CRC-32C of single bytes (reflected polynomial 0x82F63B78)."""
    t = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        t = np.where(t & 1, (t >> 1) ^ np.uint32(0x82F63B78), t >> 1)
    return t


TABLE = _crc_table()


def _over_zeros(crc: np.ndarray, n: int) -> np.ndarray:
    for _ in range(n):
        crc = TABLE[crc & 0xFF] ^ (crc >> 8)
    return crc


def _shift_tables(levels: int) -> list[np.ndarray]:
    """Per level k, four tables that carry a CRC over ``BLOCK * 2**k`` zero bytes, one per CRC byte."""
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([_over_zeros(values << np.uint32(8 * b), BLOCK) for b in range(4)])]
    for _ in range(levels - 1):
        tables.append(_shift(tables[-1], tables[-1]))
    return tables


def _shift(crc: np.ndarray, t: np.ndarray) -> np.ndarray:
    return t[0][crc & 0xFF] ^ t[1][(crc >> 8) & 0xFF] ^ t[2][(crc >> 16) & 0xFF] ^ t[3][crc >> 24]


SHIFTS = _shift_tables(32)


def masked_crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of ``data[offsets[i]:offsets[i + 1]]`` for every i; no part is empty.

    All parts advance together: CRCs of 64-byte blocks are taken column by column, carried over the
    blocks that follow them, and XORed.
    """
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK if len(ends) else 0, np.uint8)
    starts = ends * BLOCK - lengths  # zeros in front leave a CRC that starts at 0 as it is
    padded[words.spread(starts, lengths)] = data[offsets[0]:offsets[-1]]
    padded[words.spread(starts, np.minimum(lengths, 4))] ^= 0xFF  # a CRC begins with all 32 bits set
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    crc = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        crc = TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    after = np.repeat(ends, blocks) - np.arange(len(crc)) - 1
    for k in range(int(after.max(initial=0)).bit_length()):
        at = np.flatnonzero(after >> k & 1)
        crc[at] = _shift(crc[at], SHIFTS[k])
    if len(ends):
        late = np.uint64(0xFFFFFFFF) >> np.minimum(8 * lengths, 32).astype(np.uint64)  # what 4 bytes would have taken in
        crc = ~(np.bitwise_xor.reduceat(crc, ends - blocks) ^ late.astype(np.uint32))
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frame(payload: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The framed records of ``payload[offsets[i]:offsets[i + 1]]`` (bytes), and where each one starts."""
    lengths = np.diff(offsets)
    sizes = lengths + HEADER + 4
    starts = np.cumsum(sizes) - sizes
    heads = lengths.astype("<u8").view(np.uint8)
    out = np.empty(int(sizes.sum()), np.uint8)
    eights, fours = np.full(len(lengths), 8), np.full(len(lengths), 4)
    out[words.spread(starts, eights)] = heads
    out[words.spread(starts + 8, fours)] = masked_crc32c(heads, np.arange(len(lengths) + 1) * 8).astype("<u4").view(np.uint8)
    out[words.spread(starts + HEADER, lengths)] = payload[offsets[0]:offsets[-1]]
    out[words.spread(starts + HEADER + lengths, fours)] = masked_crc32c(payload, offsets).astype("<u4").view(np.uint8)
    return out, starts


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets of the same texts with ``end_id`` after each."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_token_records(docs: DataFrame, folder: str, *, tokenizer: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids under ``folder``/data and the index under ``folder``/index; return the index.

    ``folder`` must be shared storage that both Spark and ``pyarrow.fs`` open.  Index columns: the id,
    ``file``, ``offset`` and ``size`` of the record in bytes, ``width`` of an id in bytes, ``n_tokens``
    and ``token_start``, the number of ids before it in its file.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    data = f"{folder.rstrip('/')}/data"
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("file", T.StringType())] + [
        T.StructField(c, T.LongType()) for c in ("offset", "size", "width", "n_tokens", "token_start")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = words.json_tokenizer(tokenizer)
        store, path = arrow_fs.FileSystem.from_uri(data)
        store.create_dir(path, recursive=True)
        out, name, at, before = None, f"{uuid.uuid4().hex}.records", 0, 0
        try:
            for batch in batches:
                for first, ids, offsets in encoder.encode_texts(batch.column(1)):
                    ids, offsets = with_end(ids, offsets, end_id)
                    width = ids.dtype.itemsize
                    framed, starts = frame(ids.view(np.uint8), offsets * width)
                    out = out or store.open_output_stream(f"{path}/{name}")
                    out.write(framed.data)
                    n, tokens = len(starts), np.diff(offsets)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, n), pa.array([name] * n), *map(pa.array, (
                            at + starts, tokens * width + HEADER + 4, np.full(n, width), tokens, before + offsets[:-1]))],
                        names=schema.names)
                    at, before = at + len(framed), before + int(offsets[-1])
        finally:
            if out:
                out.close()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, schema).write.parquet(f"{folder.rstrip('/')}/index"))
    return read_index(spark, folder, kind)


def read_index(spark: SparkSession, folder: str, id_type: T.DataType = T.LongType()) -> DataFrame:
    """The offset index, with ``start``: how many ids all earlier documents have."""
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("_first"), F.sum("n_tokens").alias("_n"))
    # one row per file: its place among all files
    order = Window.orderBy(F.col("_first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_base"))
    return index.join(files, "file").withColumn("start", F.col("_base") + F.col("token_start")).drop("_base")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name, in whatever order they come, as rows with ``ids_crc32``.

    Checksums of lengths and payloads are compared; a damaged record raises.
    """
    data = f"{folder.rstrip('/')}/data"
    schema = T.StructType([index.schema["doc_id"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [zlib.crc32(ids.astype("<u4")) for ids in read_ids(batch, data)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                                              pa.array(crcs, pa.int64())], names=schema.names)

    return index.select("doc_id", "file", "offset", "size", "width", "start", "n_tokens").mapInArrow(read, schema)


def read_ids(index: pa.RecordBatch, data: str, max_bytes: int = 32 << 20) -> Iterator[np.ndarray]:
    """The ids of each index row's record, reading neighbouring records of a file together."""
    store, path = arrow_fs.FileSystem.from_uri(data)
    names = index.column("file").to_pylist()
    offset, size, width = (index.column(c).to_numpy() for c in ("offset", "size", "width"))
    i, source, opened = 0, None, None
    while i < len(names):
        j = i + 1
        while (j < len(names) and names[j] == names[i] and offset[j] == offset[j - 1] + size[j - 1]
               and offset[j] + size[j] - offset[i] <= max_bytes):
            j += 1
        if opened != names[i]:
            source, opened = store.open_input_file(f"{path}/{names[i]}"), names[i]
        raw = np.frombuffer(source.read_at(int(offset[j - 1] + size[j - 1] - offset[i]), int(offset[i])), np.uint8)
        starts, lengths = offset[i:j] - offset[i], size[i:j] - HEADER - 4
        payload = raw[words.spread(starts + HEADER, lengths)]
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        again, _ = frame(payload, cuts)
        if not np.array_equal(again, raw):
            raise ValueError(f"damaged record in {names[i]} between bytes {offset[i]} and {offset[j - 1] + size[j - 1]}")
        for a, b, w in zip(cuts, cuts[1:], width[i:j]):
            yield payload[a:b].view("<u2" if w == 2 else "<u4")
        i = j


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, write them as binary records in id order, and read them back by the index."""
    folder = scratch_path(spark, "token-records")
    docs = read_table(spark, sf_dir, "documents")
    index = write_token_records(docs, folder, tokenizer=words.tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_records(index, folder)
