"""Stages of the corpus pipeline on odd and empty tables."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.conftest import DOCUMENTS, prose
from tillpoint.llm.quality import keep_good_documents
from tillpoint.llm.simhash import drop_near_duplicates


@pytest.mark.parametrize("name,stage", STAGES)
def test_stage_takes_odd_and_empty_tables(spark, odd_documents, name, stage):
    out = stage(spark, odd_documents, "")
    assert out.count() > 0 and stage(spark, odd_documents.limit(0), "").count() == 0
    if name != STAGES[-1][0]:
        assert out.dtypes == odd_documents.dtypes


@pytest.mark.parametrize("name,stage", STAGES)
def test_stage_takes_columns_of_any_name_and_type(spark, documents, name, stage):
    more = documents.where("doc_id > 2").withColumns({
        "crawl-date": F.lit("2026"), "a.b": F.col("doc_id"), "_key": F.lit(1), "_row": F.lit(2), "key": F.lit(3), "row": F.lit(4), "weight": F.lit(5),
        "copies": F.lit(6), "words_cut": F.lit(7), "tags": F.create_map(F.lit("a"), F.col("doc_id"))})
    out = stage(spark, more, "")
    assert out.count() > 0
    if name != STAGES[-1][0]:
        assert out.dtypes == more.dtypes and out.where("`a.b` <> doc_id or tags['a'] <> doc_id").count() == 0


def test_stages_take_effect(spark, documents):
    docs, left = documents, {}
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, "")
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not left["quality rules"].keys() & {0, 1, 2, 3, 4}  # too short
    assert 5 in left["line dedup"] and 6 not in left["line dedup"]  # copies
    assert set(range(20, 50)) <= left["near-duplicates"].keys()


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark, documents):
    texts = [prose(s, 120) for s in range(200, 212)]
    rows = [(None if i % 2 else 7, t, "en", "s", None, "h", "x", i) for i, t in enumerate(texts)]
    copies = [(None, texts[0], "en", "s", None, "h", "x", 50), (None, texts[1], "en", "s", None, "h", "x", 51)]
    short = [(7, "too short", "en", "s", None, "h", "x", 60), (None, "short", "en", "s", None, "h", "x", 61)]
    good = keep_good_documents(spark, spark.createDataFrame(rows + copies + short, DOCUMENTS), "")
    assert sorted(r["n"] for r in good.collect()) == [*range(12), 50, 51]
    left = drop_near_duplicates(spark, good, "").collect()
    assert sorted(r["text"] for r in left) == sorted(texts) and sum(r["doc_id"] == 7 for r in left) == 6


def test_last_stage_returns_the_sequences(spark, documents):
    sequences = {}
    for r in STAGES[-1][1](spark, documents, "").orderBy("offset").collect():
        ids = sequences.setdefault(r["sequence_id"], [])
        assert len(ids) == r["offset"] and len(r["token_ids"]) == r["length"]
        ids += r["token_ids"]
    assert max(map(len, sequences.values())) <= 2048
    assert sum(ids.count(0) for ids in sequences.values()) == documents.count()  # each text ends once
