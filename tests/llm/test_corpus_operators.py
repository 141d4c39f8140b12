"""Corpus operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tillpoint.llm import components, mixing, packing, passages, quality, records, sharding, simhash, toxicity, vectors, warc, words
from tillpoint.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
BPE = words.tokenizer_file("word_bpe_49k.json")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


def encoded(texts, end):
    tok = Tokenizer.from_file(BPE)
    return {i: tok.encode(t, add_special_tokens=False).ids + [end] for i, t in texts.items()}


def groups(n, near):
    """Least member of each one's group, for a symmetric relation."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if near(i, j) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_records_round_trip(spark, documents):
    folder = scratch_path(spark, "records")
    index = records.write_token_records(documents, folder, tokenizer=BPE, end_id=2)
    got, start = by_id(records.read_token_records(index.orderBy(F.rand(1)), folder)), 0
    for i, ids in sorted(encoded(texts_of(documents), 2).items()):
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_checksum_is_masked_crc32c():
    known = {b"123456789": 0xE3069283, b"a": 0xC1D04330, b"\0" * 32: 0x8A9136AA}
    data = b"".join(known)
    got = records.masked_crc32c(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, known)]))
    assert got.tolist() == [((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF for crc in known.values()]


def test_packing_places_every_token_once(documents):
    pieces = packing.pack(packing.token_pieces(documents, tokenizer=BPE, end_id=0)).collect()
    want = {(i, k // 2048): (k, zlib.crc32(np.array(ids[k:k + 2048], "<u4")))
            for i, ids in encoded(texts_of(documents), 0).items() for k in range(0, len(ids), 2048)}
    assert {(r["doc_id"], r["piece"]): (r["start"], r["ids_crc32"]) for r in pieces} == want
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048


def test_best_fit_takes_the_fullest_that_fits_and_closes_the_fullest():
    bins = packing.BestFit(capacity=10, most_open=2)
    assert [bins.place(n) for n in (6, 8, 2, 4, 9, 7, 1, 3)] == [(0, 0), (1, 0), (1, 8), (0, 6), (2, 0), (3, 0), (2, 9), (3, 7)]
    bins = packing.BestFit(capacity=10, most_open=2)
    assert [bins.place(n) for n in (5, 8, 7, 2)] == [(0, 0), (1, 0), (2, 0), (2, 7)]


def test_fingerprints_and_groups(documents):
    texts = texts_of(documents)
    prints = {}
    for i, text in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root = groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(documents))
    assert all((got[i]["fp"] % 2**64, got[i]["component_id"]) == (prints[i], root[i]) for i in texts)


@pytest.mark.parametrize("radius", [1, 4])
def test_masks_cover_every_pair_in_the_radius(radius):
    r = random.Random(0)
    masks = [m % 2**64 for m in simhash.covering_masks(radius)]
    for _ in range(2000):
        flipped = sum(1 << b for b in r.sample(range(64), radius))
        assert any(not m & flipped for m in masks)


def test_a_bucket_larger_than_a_block_stays_connected(spark):
    # a chain in which only neighbours are within the radius
    chain = [sum(0xF << 4 * k for k in range(n)) for n in range(1, 16)]
    near = [c | 1 << 60 + b for c in chain for b in range(3)]
    nodes = spark.createDataFrame([(v,) for v in chain + near], "fp long")
    old, simhash.BLOCK = simhash.BLOCK, 4
    try:
        found = components.connected_components(simhash.near_links(nodes)).collect()
    finally:
        simhash.BLOCK = old
    assert {r["root"] for r in found} == {min(chain + near)} and len(found) == len(set(chain + near)) - 1


def test_quality_counts(documents):
    got = by_id(quality.measure(documents, vocabulary=words.tokenizer_file("piece_bpe_32k.model")))
    for i, text in texts_of(documents).items():
        w, seen, dup = re.findall(WORD, text), set(), 0
        for line in text.split("\n"):
            if re.search(WORD, line):
                dup += line in seen
                seen.add(line)
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        twice = {v for v, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, v in enumerate(windows) if v in twice for j in range(8)}
        assert [got[i][c] for c in quality.COUNTS] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)]


def test_text_unlike_its_language_is_rejected(spark):
    good = [(i, prose(i, 200), "xx") for i in range(60)]
    junk = [(100 + i, " ".join(w + "%&$" for w in prose(i, 200).split()), "xx") for i in range(5)]
    rows = quality.judge(quality.measure(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"),
                                         vocabulary=words.tokenizer_file("piece_bpe_32k.model")))
    kept = {r["doc_id"] for r in rows.where("kept").collect()}
    assert len(kept & set(range(60))) >= 58 and not kept & set(range(100, 105))


def test_a_language_keeps_its_standard_in_a_larger_corpus(spark):
    # invented measures: "rare" has 40 texts, "few" has 5, and both tokenise unlike the 50,000 of "main"
    rows = spark.range(50_045).selectExpr(
        "id as doc_id", "case when id < 40 then 'rare' when id < 45 then 'few' else 'main' end as lang", "100L as n_words", "0L as n_repeat_words",
        "if(id < 45, 2.0D, 4.0D) + id % 10 / 100 as chars_per_token", "0.0D as byte_share", "0.9D as token_entropy")
    for corpus in (rows, rows.where("lang <> 'main'")):
        assert corpus.transform(quality.judge).where("kept and lang <> 'main'").count() == 45


def test_shards_are_balanced_and_few_documents_move(spark, odd_documents):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"))
    before, after = (by_id(sharding.assign_shards(ids, n, F.col("doc_id"), F.lit(0))) for n in (24, 25))
    for placed, n in ((before, 24), (after, 25)):
        counts = Counter(r["shard"] for r in placed.values())
        assert len(counts) == n and max(counts.values()) - min(counts.values()) <= 1
        assert {(r["shard"], r["slot"]) for r in placed.values()} == {(s, k) for s, c in counts.items() for k in range(c)}
    assert sum(before[i]["shard"] != after[i]["shard"] for i in before) < 0.4 * len(before)
    assert sharding.assign_shards(odd_documents, 7, F.col("doc_id"), F.col("text")).count() == odd_documents.count()


def test_mix_meets_its_targets(spark):
    r = random.Random(3)
    cells = [(a, b, r.randint(5, 500)) for a in "abc" for b in "xyz"]
    targets = {"s": {"a": 0.2, "b": 0.5, "c": 0.3}, "t": {"x": 0.4, "y": 0.4, "z": 0.2}}
    raked = {(x["s"], x["t"]): x["factor"] for x in mixing.rake(spark.createDataFrame(cells, "s string, t string, weight long"), targets).collect()}
    for place, dim in enumerate(targets):
        for value, share in targets[dim].items():
            assert sum(w * raked[a, b] for a, b, w in cells if (a, b)[place] == value) == pytest.approx(share, abs=1e-6)
    assert mixing.capped_shares({"a": 8, "b": 1, "c": 1}, 0.5) == pytest.approx({"a": 0.5, "b": 0.25, "c": 0.25})


def test_small_sources_share_what_a_capped_one_gives_up(spark):
    rows = [(i, "x", "hot" if i < 3000 else f"s{i % 300}") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dims = {"source": F.col("source")}
    got = {r[0]: r[1] for r in mixing.mix(docs, dims, F.lit(1), most={"source": 0.25}).groupBy("source").agg(F.avg("probability")).collect()}
    assert got["hot"] == pytest.approx(2 / 3) and min(p for s, p in got.items() if s != "hot") == pytest.approx(1)
    asked = mixing.mix(docs, dims, F.lit(1), targets={"source": {"hot": 0.9, "s1": 0.06, "s2": 0.04}})
    got = {r[0]: r[1] for r in asked.groupBy("source").agg(F.sum("probability")).collect()}
    assert got["s1"] / got["hot"] == pytest.approx(0.06 / 0.9) and got["s2"] / got["hot"] == pytest.approx(0.04 / 0.9) and got["s3"] == 0


def test_a_scarce_language_does_not_shrink_the_mix(spark):
    docs = spark.createDataFrame([(i, "x", "fr" if i % 50 == 0 else "en") for i in range(10_000)], "doc_id long, text string, lang string")
    dims, cap = {"lang": F.col("lang")}, {"lang": 0.5}
    drawn = lambda **more: {r[0]: r[1] for r in mixing.mix(docs, dims, F.lit(1), most=cap, **more).groupBy("lang").agg(F.sum("copies")).collect()}
    exact = drawn()
    assert exact["fr"] == 200 and 120 < exact["en"] < 280
    whole = drawn(keep=0.75)
    assert whole["fr"] == 200 and 7000 < whole["en"] < 7600
    repeated = drawn(most_copies=10)
    assert repeated["fr"] == 2000 and 1800 < repeated["en"] < 2200
    told = {r["value"]: r for r in mixing.marginals(docs, dims, F.lit(1), most=cap, keep=0.75).collect()}
    assert (told["fr"]["share"], told["fr"]["target"]) == (0.02, 0.5) and told["fr"]["mixed"] == pytest.approx(200 / 7500)


def test_topics_come_from_words_of_several_languages(spark):
    texts = ["The patient saw a doctor.", "Das Gericht und das Gesetz.", "La recette: farine et beurre", "patient doctor court license warranty",
             "one doctor", "", "Doctors patients", "bank bank"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.text_topic(F.col("t"))).collect()]
    assert got == ["health", "law", "food", "law", "other", "other", "other", "finance"]


def test_archive_takes_ids_of_any_size(spark):
    rows = [(i, prose(i % 7, 60) + str(i)) for i in (-2**63, 2**63 - 1, 0, *range(50))] + [(None, prose(9, 50))] * 3
    folder = scratch_path(spark, "archive")
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u"))
    manifest = warc.write_archive(pages, folder, least_files=4)
    assert manifest.count() >= 4
    got = Counter((r["page_id"], r["payload_digest"]) for r in warc.read_archive(manifest, folder).collect())
    assert got == Counter((i, hashlib.sha1(h.encode()).hexdigest()) for i, h in rows)
    empty = warc.write_archive(pages.limit(0), scratch_path(spark, "archive"))
    assert empty.count() == 0 and warc.read_archive(empty, folder).count() == 0


def test_archive_round_trip_with_revisits(spark, documents):
    same = "<p>" + "ü" * 900
    pages = {1: same, 2: "", 3: None, 4: same, 5: "x" * 999, 6: "x" * 999, 9: same, 7: "<html>\r\n\r\n"} | {k: prose(k, 400) for k in range(20, 60)}
    rows = spark.createDataFrame([(i, None if i == 2 else f"http://a/b c\n{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    shas = []
    for parts in (1, 5):
        folder = scratch_path(spark, "archive")
        manifest = warc.write_archive(rows.repartition(parts), folder, least_files=4)
        shas.append(sorted(r["sha256"] for r in manifest.collect()))
        for i, r in by_id(warc.read_archive(manifest, folder), "page_id").items():
            raw = (pages[i] or "").encode()
            revisit = i in (1, 4)
            assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (
                len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)
    assert shas[0] == shas[1] and len(shas[0]) > 1


def test_archive_keeps_every_payload_of_shared_and_missing_ids(spark):
    same, other = "a" * 2000, "b" * 2000
    rows = [(1, same), (1, other), (9, same), (None, same), (None, "c" * 2000), (None, "c" * 2000), (None, None)]
    folder = scratch_path(spark, "archive")
    manifest = warc.write_archive(spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string")), folder)
    sha = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    got = Counter((r["page_id"], r["payload_digest"], r["refers_to"]) for r in warc.read_archive(manifest, folder).collect())
    assert got == Counter((i, sha(h), 9 if h == same and i != 9 else None) for i, h in rows)


def test_vectors_link_as_in_brute_force(spark, documents):
    r = np.random.default_rng(5)
    base = r.normal(size=(30, 8))
    x = [v + r.normal(size=8) * s for v in base for s in (0, 0.05, 0.15, 0.3)] + [base[0], base[0] * 3]
    rows = [(i, v.tolist(), int(i // 4 % 2)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, base[0].tolist(), None), (904, [1.0, None], 1), (905, [], 1), (906, [1.0], 1)]
    got = by_id(vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")), "vec_id")
    u = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.array([v[2] for v in rows])[:, None] == np.array([v[2] for v in rows])[None, :])
    root = groups(len(x), lambda i, j: near[i, j])
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(x))] == [(near[i].sum() - 1, root[i]) for i in range(len(x))]
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i, *_ in odd)


def test_pairs_of_vector_blocks_are_compared_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 80)
    monkeypatch.setattr(vectors, "PART_BLOCKS", 2)
    monkeypatch.setattr(vectors, "STRIP", 3)
    plans, cut = [], vectors.cut_lineage
    monkeypatch.setattr(vectors, "cut_lineage", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or cut(df))
    r = np.random.default_rng(6)
    x = np.concatenate([v + r.normal(size=(5, 8)) * 0.1 for v in r.normal(size=(40, 8))])
    got = by_id(vectors.near_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")), "vec_id")
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.93
    root = groups(len(x), lambda i, j: near[i, j])
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(x))] == [(near[i].sum() - 1, root[i]) for i in range(len(x))]
    assert ["Exchange" in plan for columns, plan in plans if columns == ["a", "b", "n"]] == [False]


def test_vectors_may_share_an_id_or_have_none(spark):
    a, b, c = [1.0, 0.0], [0.99, 0.1], [0.0, 1.0]
    rows = [(7, a, 1), (7, c, 1), (9, b, 1), (None, b, 1), (None, c, 2), (None, None, 2), (None, c, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in vectors.near_vectors(df).where("vec_id is not null").collect())
    assert got == [(7, 0, 7), (7, 2, 7), (9, 2, 7)]
    assert Counter(tuple(r)[1:] for r in vectors.near_vectors(df).where("vec_id is null").collect()) == {(2, 7): 1, (1, None): 2, (0, None): 1}
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_a_passage_first_seen_without_an_id_is_cut_elsewhere(spark):
    shared = prose(99, 80)
    texts = [prose(i, 60) + "\n" + shared for i in range(3)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (None, texts[2])], "doc_id long, text string")
    assert sorted(r["words_cut"] for r in passages.drop_repeated_passages(docs).collect()) == [0, 80, 80]
    with_id = spark.createDataFrame([(None, texts[0]), (5, texts[1])], "doc_id long, text string")
    assert {r["row"]["doc_id"]: r["words_cut"] for r in passages.drop_repeated_passages(with_id).collect()} == {5: 0, None: 80}


def test_repeated_passage_stays_once(documents):
    texts, shared = texts_of(documents), prose(99, 80)
    got = by_id(passages.drop_repeated_passages(documents).select("row.doc_id", "text", "words_cut"))
    assert got[10]["text"] == texts[10] and shared not in got[11]["text"]
    assert got[11]["text"].startswith(prose(6, 80)) and got[11]["text"].endswith(prose(7, 60))
    assert got[6]["text"] == "" and got[5]["text"] == texts[5]
    assert all((got[i]["text"] or "") == texts[i] for i in texts if i not in (6, 8, 11))


def test_nearly_every_shared_passage_is_found(spark):
    """Passages of 50 to 60 words in two or three sentences, each put into two texts of its own."""
    rows = []
    for i in range(200):
        r = random.Random(i)
        w = [f"w{r.randrange(10**6)}" for _ in range(50 + i % 11)]
        shared = " ".join(x + ("." if k in (len(w) - 1, 20, 38 + i % 20) else "," if k % 8 == 7 else "") for k, x in enumerate(w))
        rows += [(2 * i + k, f"{prose(1000 + 2 * i + k, 90)} {shared} {prose(5000 + 2 * i + k, 60)}") for k in (0, 1)]
    got = by_id(passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
                .select("row.doc_id", "words_cut"))
    assert not any(got[i]["words_cut"] for i in range(0, 400, 2))  # first occurrences stay
    assert sum(got[i]["words_cut"] >= 30 for i in range(1, 400, 2)) >= 0.9 * 200


def test_toxicity_on_held_out_texts(spark):
    # invented insults; labels are made up for the test
    r = random.Random(8)
    rows = [(i, prose(i, 60) + (" " + " ".join(r.sample(["grumpkin", "snarfel", "idiot", "wozzle"], 2)) if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known, weights = toxicity.train(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "toxic"))
    got = by_id(toxicity.score(df.where("doc_id >= 300"), known, weights))
    assert sum((got[i]["score"] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows[300:]) >= 97


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {k: 500 for k in range(501, 560)}
