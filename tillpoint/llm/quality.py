"""Quality rules on whole texts: length, repetition, and how well a public vocabulary fits the text.

Text that resembles what a tokeniser was trained on needs few tokens.  Per document the rules measure
characters (letters and digits) per token, the share of byte-fallback tokens, and the entropy of tokens
within stretches of text, over what their number allows.  Each measure has a rejection band per language: its
median over the language's documents that pass the base rules, plus or minus a multiple of the spread that
its quartiles show, wider for short texts.  A language is thus judged by its own standard, and text that
tokenises like no other text of its language is rejected, whatever else the corpus holds.

A null or empty text has no words and fails the base rules.  Languages with too few documents for quartiles, and
documents without a language, have no standard of their own and are judged by the base rules only.  Repeated rows
are judged alike.  Further columns may have any name and type.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import words
from tillpoint.llm.inputs import read_table, row_key
from tillpoint.session import cut_lineage, maybe_broadcast

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIT = ["chars_per_token", "byte_share", "token_entropy"]
#: Tokens in a stretch over which entropy is taken.
STRETCH = 128
#: Half the width of a band, in standard deviations of a normal distribution with the same quartiles.
BAND = 5.0
#: Standard deviations are taken to be this large at least.
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.005}
#: A text of this many words gets a band wider by the square root of two.
SHORT = 30
#: A language needs this many documents that pass the base rules to have bands.
LEAST_DOCUMENTS = 30


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    lines = lists.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = lines.indices.to_numpy().astype(np.int64)
    keep = has_word[codes]
    distinct = np.unique(text[keep] * len(has_word) + codes[keep]) // max(1, len(has_word))
    return np.bincount(text[keep], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, words inside an 8-word window that the text holds twice or more, the first one included."""
    n_windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    starts = words.spread(offsets[:-1], n_windows)
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.int64)
    # 64-bit hash of each window's word codes and its text
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    hashed = np.repeat(np.arange(len(n_windows), dtype=np.uint64), n_windows) * np.uint64(0x94D049BB133111EB)
    for i in range(WINDOW):
        hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + mixed[starts + i]
        hashed ^= hashed >> np.uint64(31)
    order = np.argsort(hashed, kind="stable")
    same = hashed[order][1:] == hashed[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts[twice], 1)
    np.add.at(edges, starts[twice] + WINDOW, -1)
    return _sums(np.cumsum(edges[:-1]) > 0, offsets)


def measure(docs: DataFrame, *, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``lang``, the counts of the base rules and the three measures of fit, per row."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, is_byte = words.piece_tokenizer(vocabulary)
        for batch in batches:
            for first, part in words.slices(batch.column(1)):
                codes, offsets, found = words.split_words(part)
                starts, lengths = encoder.lookup(found)
                chars, letters = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (
                    pc.utf8_length(found), pc.count_substring_regex(found, r"[\p{L}\p{N}]")))
                n_words, word_chars = np.diff(offsets), _sums(chars[codes], offsets)
                per_word = lengths[codes]
                ids = encoder.ids[words.spread(starts[codes], per_word)]
                cuts = np.concatenate([[0], np.cumsum(per_word)])[offsets]
                n_tokens = np.maximum(np.diff(cuts), 1)
                symbols = pc.count_substring_regex(part, r"[#*$%&|<>]").cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(part)) for i in (0, 2)), pa.array(n_words), pa.array(word_chars), symbols,
                     pa.array(repeated_lines(part)), pa.array(repeated_words(codes, offsets)), pa.array(_sums(letters[codes], offsets) / n_tokens),
                     pa.array(_sums(is_byte[ids], cuts) / n_tokens), pa.array(token_entropy(ids, cuts))],
                    names=["doc_id", "lang", *COUNTS, *FIT])

    kinds = [f"doc_id {docs.schema[id_col].dataType.simpleString()}", "lang string", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FIT)]
    return docs.select(F.col(id_col), F.col(text_col), F.col(lang_col).cast("string")).mapInArrow(measured, ", ".join(kinds))


def token_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the mean entropy of the ids in stretches of ``STRETCH`` or more, each over its possible most.

    Shorter texts are one stretch.  A text of fewer than two ids has entropy 1.
    """
    n = np.diff(offsets)
    stretches = np.maximum(n // STRETCH, 1)
    first = np.cumsum(stretches) - stretches
    at = np.arange(len(ids)) - np.repeat(offsets[:-1], n)
    stretch = np.repeat(first, n) + np.minimum(at // STRETCH, np.repeat(stretches, n) - 1)
    keys = np.sort(stretch << 32 | ids)
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) if len(keys) else np.zeros(0, np.int64)
    runs = np.diff(ends, prepend=-1)
    total = int(stretches.sum())
    size = np.bincount(stretch, minlength=total)
    inside = np.bincount(keys[ends] >> 32, runs * np.log2(runs), minlength=total)
    most = np.log2(np.maximum(size, 2))
    share = np.where(size > 1, (most - inside / np.maximum(size, 1)) / most, 1.0)
    return np.add.reduceat(share * size, first) / np.maximum(n, 1) + (n == 0) if len(n) else share


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    rows = measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    edges = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(c) for c in FIT]
    bands = cut_lineage(rows.where("not base_failed and lang is not null").groupBy("lang").agg(F.count("*").alias("n"), *edges)
                        .where(F.col("n") >= LEAST_DOCUMENTS).select("lang", F.struct(*FIT).alias("own")))
    rows = rows.join(maybe_broadcast(bands), "lang", "left")  # one row per language, so the documents stay where they are
    wider = F.sqrt(1 + SHORT / F.greatest("n_words", F.lit(1)))
    fits = F.lit(True)
    for c in FIT:
        low, middle, high = (F.col(f"own.{c}")[i] for i in range(3))
        spread = F.greatest((high - low) / 1.349, F.lit(LEAST_SPREAD[c]))
        fits = fits & (F.abs(F.col(c) - middle) <= BAND * spread * wider)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("own").isNull() | fits)).drop("own")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, measures and verdict of every document."""
    return _judged(read_table(spark, sf_dir, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    # a verdict follows from text and language, so it holds for all rows that share both
    judged = _judged(docs.select(row_key().alias("doc_id"), "text", "lang"))
    kept = judged.where("kept").select(F.struct("doc_id", "lang").alias("key")).distinct()
    rows = docs.select(F.struct(row_key().alias("doc_id"), F.col("lang").cast("string")).alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def _judged(docs: DataFrame) -> DataFrame:
    rows = judge(cut_lineage(measure(docs, vocabulary=words.tokenizer_file("piece_bpe_32k.model"))))
    return rows.select("doc_id", *COUNTS, "base_failed", "kept", "lang", *FIT)
