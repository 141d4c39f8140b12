"""The corpus pipeline: from raw documents to packed training sequences, one operator after another.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables.
``run`` stores every stage's result in the shared checkpoint folder, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.llm.inputs import read_table, stored
from tillpoint.llm.mixing import sample_mixture
from tillpoint.llm.packing import packed_documents
from tillpoint.llm.passages import cut_repeated_passages
from tillpoint.llm.quality import keep_good_documents
from tillpoint.llm.simhash import drop_near_duplicates

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", sample_mixture),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token ids of each piece and where it lies in the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
