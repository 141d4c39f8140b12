"""Spelling variants: words one edit apart, found by probing edits against Bloom filters.

A word's neighbours are the words that differ from it by one inserted, deleted or replaced character.  Comparing
all words in pairs would be quadratic, so each word makes its own edits and asks a filter of the vocabulary which
of them exist.  The filters are blocked, one 64-bit block per look-up, and there is one for each word length.
Only edits that a filter lets through are shuffled, to a join with the vocabulary that removes false positives.

Deletions find insertions as well, seen from the longer word, and of two words that differ in one character only
the one with the smaller character asks.  Every pair is thus found once.

The filters never exceed ``MOST_BYTES``.  A vocabulary too large for that lets more edits through to the join,
which changes nothing in the result.

Null and empty texts have no words.  Repeated rows count as often as they occur.  An empty table, or one whose
words are all too short or too rare, gives no rows.  Words may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import words
from tillpoint.session import cut_lineage

#: What separates words, for Arrow's regular expressions: all but Latin letters with and without accents.
SEPARATOR = r"[^A-Za-z\x{C0}-\x{FF}]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word takes the form of a neighbour that is this many times as frequent.
TIMES = 2
BITS_PER_WORD = 24
#: The most that all filters together take on the driver and in each Python worker.
MOST_BYTES = 128 << 20
#: Words of this length and longer share a filter.
LONGEST = 40
#: Filter blocks that one task fills.
SLICE = 1 << 16
#: Edits probed at once.
AT_ONCE = 1 << 21

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, *, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` for every frequent word of whole texts; only A to Z are lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in words.slices(batch.column(0)):
                codes, _, found = words.split_words(pc.ascii_lower(pc.replace_substring_regex(part, SEPARATOR, " ")))
                long = pc.greater_equal(pc.utf8_length(found), least_letters)
                n = pa.array(np.bincount(codes, minlength=len(found)))
                yield pa.RecordBatch.from_arrays([found.filter(long).cast(pa.string()), n.filter(long)], names=["word", "n"])

    return (docs.select(text_col).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _letters(found: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, each word's offsets into them, and each letter's place in its word."""
    lengths = pc.utf8_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(found.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return codes, offsets, np.arange(len(codes)) - np.repeat(offsets[:-1], lengths)


def _hashes(codes: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A polynomial hash of every word, its running sums over the letters, and the power of each letter."""
    powers = np.full(int(place.max(initial=0)) + 1, BASE, np.uint64)
    powers[0] = 1
    power = np.cumprod(powers)[place]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power, dtype=np.uint64)])
    return sums[offsets[1:]] - sums[offsets[:-1]], sums, power


def _places(hashes: np.ndarray, lengths: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, and the five bits that it sets there."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    shard = np.minimum(lengths, LONGEST)
    block = first[shard] + ((h >> np.uint64(32)) * size[shard].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(h), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return block, bits


def vocabulary_filter(vocabulary: DataFrame, most_bytes: int = MOST_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of the Bloom filters of all lengths, and where each length's filter begins and how long it is."""
    counts = np.zeros(LONGEST + 1, np.int64)
    for r in vocabulary.groupBy(F.least(F.char_length("word"), F.lit(LONGEST)).alias("l")).count().collect():
        counts[r["l"]] = r["count"]
    bits = min(float(BITS_PER_WORD), 8.0 * most_bytes / max(1, counts.sum()))
    size = np.maximum(1, counts * bits // 64).astype(np.int64)
    first = np.cumsum(size) - size

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets, place = _letters(batch.column(0))
            block, bits = _places(_hashes(codes, offsets, place)[0], np.diff(offsets), first, size)
            yield pa.RecordBatch.from_arrays([pa.array(block // SLICE), pa.array(block % SLICE), pa.array(bits.view(np.int64))],
                                             names=["slice", "block", "bits"])

    def filled(table: pa.Table) -> pa.Table:
        blocks = np.zeros(SLICE, np.uint64)
        np.bitwise_or.at(blocks, table["block"].to_numpy(), table["bits"].to_numpy().view(np.uint64))
        return pa.table({"slice": table["slice"][:1], "blocks": pa.array([blocks.tobytes()], pa.binary())})

    slices = (vocabulary.select("word").mapInArrow(placed, "slice long, block long, bits long")
              .groupBy("slice", "block").agg(F.bit_or("bits").alias("bits"))
              .groupBy("slice").applyInArrow(filled, "slice long, blocks binary"))
    out = np.zeros(-(-int(size.sum()) // SLICE) * SLICE, np.uint64)
    for r in slices.toLocalIterator():
        out[r["slice"] * SLICE:(r["slice"] + 1) * SLICE] = np.frombuffer(r["blocks"], np.uint64)
    return out, first, size


def _probed(found: pa.Array, letters: np.ndarray, blocks: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, str]]:
    """``(word, edit)`` for all edits of ``found`` that the filters let through."""
    texts = found.to_pylist()
    codes, offsets, place = _letters(found)
    whole, sums, power = _hashes(codes, offsets, place)
    word = np.repeat(np.arange(len(texts)), np.diff(offsets))
    lengths = np.diff(offsets)[word]

    def known(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, bits = _places(hashes, lengths, first, size)
        return np.flatnonzero(blocks[block] & bits == bits)

    # without the last letter of a run; the others of the run give the same word
    last = np.flatnonzero(np.append(codes[1:] != codes[:-1], True) | (place == lengths - 1))
    before = sums[last] - sums[offsets[word[last]]]
    after = (sums[offsets[word[last] + 1]] - sums[last + 1]) * np.uint64(UNBASE)
    for i in last[known(before + after, lengths[last] - 1)].tolist():
        text, at = texts[word[i]], place[i]
        yield word[i], text[:at] + text[at + 1:]
    step = max(1, AT_ONCE // max(1, len(letters)))
    for start in range(0, len(codes), step):
        here = slice(start, start + step)
        i, k = np.nonzero(codes[here, None] < letters)
        i += start
        hit = known(whole[word[i]] + (letters[k] - codes[i]) * power[i], lengths[i])
        for j, letter in zip(i[hit].tolist(), letters[k[hit]].tolist()):
            text, at = texts[word[j]], place[j]
            yield word[j], text[:at] + chr(letter) + text[at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all ordered pairs of ``vocabulary`` (``word``, ``n``) that are one edit apart."""
    spark = vocabulary.sparkSession
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct()
    letters = np.array(sorted(ord(r["c"]) for r in alphabet.collect()), np.uint64)  # as many as SEPARATOR leaves
    shared = spark.sparkContext.broadcast(vocabulary_filter(vocabulary))

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = list(_probed(batch.column(0), letters, *shared.value))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array([i for i, _ in hits], pa.int64())) for c in batch.columns), pa.array([e for _, e in hits], pa.string())],
                names=["word", "n", "near"])

    edits = vocabulary.select("word", "n").mapInArrow(probed, "word string, n long, near string")
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = cut_lineage(edits.join(exact, "near").select("word", "n", "near", "near_n"))
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def group_variants(vocabulary: DataFrame, times: int = TIMES) -> DataFrame:
    """``vocabulary`` (``word``, ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is its most frequent neighbour, the first in code-point order among equals, if that occurs at
    least ``times`` as often.  The root is where a word's forms end, the word itself where it has none.
    """
    vocabulary = cut_lineage(vocabulary)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.less") >= times * F.col("n")
    rows = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n")))
    # every round doubles the forms followed; counts grow along them, so there are few
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` with the form that each is a variant of."""
    return group_variants(word_counts(docs))
