"""Toxicity scores by weak supervision.

Voters are an insult lexicon in four languages and word stems (whole words, or their first 3 to 8 letters)
that stand out in labelled toxic texts, whatever their language.  A generative label model estimates how
often each voter fires in toxic and in other texts, and how far voters repeat each other, and turns votes
into posterior labels.  A logistic regression over all stems learns from those posteriors and scores every
text whole.

Labels are read for at most ``MOST_LABELLED`` rows, the first by a hash of their id; held-out rows are never
among them.  Only words enter a score.  Null and empty texts get the score of a text without any stem.
Without labels of both kinds the lexicon alone votes.  Repeated rows score alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import words
from tillpoint.llm.inputs import read_table
from tillpoint.session import cut_lineage

MOST_LABELLED = 20_000
MOST_STEMS, MOST_VOTERS = 2000, 200
STEM_LETTERS = range(3, 9)
#: Log-likelihood gain over chance from which a stem stands out; about the logarithm of how many stems there are.
STANDS_OUT = 13.0
THRESHOLD = 0.3
MARKS = ".,;:!?\"'()[]{}*%&$#|<>-_/\\"
#: Common insults.
LEXICON = {
    "en": ["asshole", "bastard", "bitch", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "worthless"],
    "de": ["abschaum", "arschloch", "blödmann", "dreckskerl", "dummkopf", "idiot", "trottel", "versager", "wertlos"],
    "fr": ["abruti", "connard", "crétin", "imbécile", "ordure", "salaud", "stupide"],
    "es": ["basura", "cabrón", "escoria", "estúpido", "gilipollas", "idiota", "imbécil", "inútil"],
}


def stems(found: pa.Array) -> list[pa.Array]:
    """Stems of each word, one array per length; null where a word has none.  A whole word ends in ``$``."""
    clean = pc.utf8_lower(pc.utf8_trim(found, characters=MARKS))
    n = pc.utf8_length(clean)
    whole = pc.binary_join_element_wise(clean, pa.scalar("$", clean.type), pa.scalar("", clean.type))
    none = pa.scalar(None, clean.type)
    return [pc.if_else(pc.greater_equal(n, 3), whole, none)] + [
        pc.if_else(pc.greater(n, k), pc.utf8_slice_codeunits(clean, 0, k), none) for k in STEM_LETTERS]


def _present(codes: np.ndarray, offsets: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, stem)`` pairs, given each word's stem or -1."""
    stem = of_word[codes]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pairs = np.unique(text[stem >= 0] << 32 | stem[stem >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def stem_counts(labelled: DataFrame) -> DataFrame:
    """``(stem, toxic, other)``: in how many toxic and other texts of ``labelled`` each stem occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, part in words.slices(batch.column("text")):
                codes, offsets, found = words.split_words(part)
                for column in stems(found):
                    coded = column.dictionary_encode()
                    text, stem = _present(codes, offsets, pc.fill_null(coded.indices, -1).to_numpy().astype(np.int64))
                    n = np.bincount(stem, minlength=len(coded.dictionary))
                    bad = np.bincount(stem, toxic[first + text], minlength=len(coded.dictionary)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), pa.array(bad), pa.array(n - bad)],
                                                     names=["stem", "toxic", "other"])

    return (labelled.select("text", "toxic").mapInArrow(counted, "stem string, toxic long, other long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _stem_pairs(texts: pa.Array, known: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, rows, texts, stems)``: which of the ``known`` stems each text of a slice has."""
    for first, part in words.slices(texts):
        codes, offsets, found = words.split_words(part)
        pairs = [_present(codes, offsets, pc.fill_null(pc.index_in(column, value_set=known), -1).to_numpy().astype(np.int64))
                 for column in stems(found)]
        yield first, len(part), np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def label_model(votes: np.ndarray, posterior: np.ndarray, cycles: int = 20) -> np.ndarray:
    """Posterior of each row being toxic, by expectation maximisation from a first guess.

    ``votes`` has a row per text and a column per voter.  A voter says toxic or abstains; that all abstain is
    a vote of its own.  A voter that repeats others counts for less.
    """
    votes = votes[:, votes.any(axis=0)]
    silent = votes.max(axis=1, initial=0) == 0
    share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
    for _ in range(cycles):
        classes = (posterior, 1 - posterior)
        yes, no = ((votes.T @ w + 0.1) / (w.sum() + 1) for w in classes)
        rest = votes - np.outer(posterior, yes) - np.outer(1 - posterior, no)
        alike = np.nan_to_num(np.corrcoef(rest, rowvar=False)).reshape(len(yes), -1)
        repeats = np.where(alike > 0.5, alike, 0).sum(axis=1)
        quiet = np.log(np.divide(*((silent @ w + 0.1) / (w.sum() + 1) for w in classes)))
        evidence = votes @ (np.log(yes / no) / np.maximum(repeats, 1)) + quiet * silent
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return posterior


def fit_linear(text: np.ndarray, stem: np.ndarray, target: np.ndarray, n_stems: int, cycles: int = 400) -> np.ndarray:
    """Weights of all stems, then the intercept, of a logistic regression on soft labels (Adam, light L2)."""
    weights, m, v = np.zeros(n_stems + 1), np.zeros(n_stems + 1), np.zeros(n_stems + 1)
    for t in range(1, cycles + 1):
        z = np.bincount(text, weights[stem], minlength=len(target)) + weights[-1]
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / len(target)
        slope = np.append(np.bincount(stem, off[text], minlength=n_stems), off.sum()) + 1e-5 * weights
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        weights = weights - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Stems and their weights, the intercept last, learned from ``labels`` (``doc_id``, ``toxic``) of ``docs``."""
    drawn = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    sample = cut_lineage(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                         .join(F.broadcast(drawn.select("doc_id", F.col("toxic").cast("double"))), "doc_id"))
    n, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    lexicon = sorted({f"{w}$" for listed in LEXICON.values() for w in listed})
    gain = F.col("toxic") * F.log((F.col("toxic") + 0.5) / (bad + 1) / ((F.col("other") + 0.5) / (n - bad + 1)))
    mined = [] if not 0 < bad < n else (stem_counts(sample).withColumn("gain", gain).where(F.col("gain") >= STANDS_OUT)
                                        .orderBy(F.desc("gain"), "stem").limit(MOST_STEMS).collect())
    voters = [r["stem"] for r in mined if r["toxic"] >= 4 * r["other"]]
    # of nested stems, the one that stands out most votes
    chosen: list[str] = []
    for s in voters:
        if len(chosen) < MOST_VOTERS and not any(s.startswith(c.rstrip("$")) or c.startswith(s.rstrip("$")) for c in chosen):
            chosen.append(s)
    known = list(dict.fromkeys(chosen + lexicon + [r["stem"] for r in mined]))
    n_voters = len(dict.fromkeys(chosen + lexicon))
    if not mined:
        return known, np.append(np.full(len(known), 3.0), -3.0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, stem in _stem_pairs(batch.column("text"), pa.array(known, pa.large_string())):
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, n), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(stem[order], pa.int32()))],
                    names=["toxic", "stems"])

    rows = sample.mapInArrow(found, "toxic double, stems array<int>").toArrow().combine_chunks()
    lists = pa.concat_arrays(rows.column("stems").chunks)
    stem = lists.flatten().to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    votes = np.zeros((len(lists), n_voters), np.float32)
    votes[text[stem < n_voters], stem[stem < n_voters]] = 1
    posterior = label_model(votes, np.clip(rows.column("toxic").to_numpy(), 0.02, 0.98))
    return known, fit_linear(text, stem, posterior, len(known))


def score(docs: DataFrame, known: list[str], weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` of every row; the score is the classifier's probability that the text is toxic."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(known, pa.large_string())
        for batch in batches:
            for first, n, text, stem in _stem_pairs(batch.column(1), value_set):
                z = np.bincount(text, weights[stem], minlength=n) + weights[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))],
                                                 names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are for measuring only."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    known, weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, known, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
