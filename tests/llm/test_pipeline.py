import os

from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.secret_scan import MASK

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_pass_documents_on(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, DATA).cache()
        assert left.columns == docs.columns, name
        counts.append(left.count())
        if name == "near duplicates":
            assert near_duplicates(left).where("not kept").count() == 0
            # A made-up credential at the end of every text, for the next stage.
            left = left.withColumn("text", F.concat("text", F.lit(" token=abcdef1")))
        if name == "secrets":
            assert left.where(~left["text"].endswith(MASK)).count() == 0
        docs = left
    assert 0 < counts[1] <= counts[0] < 200 and counts[2] == counts[1]


def test_whole_run_fills_sequences_without_gaps(spark):
    rows = corpus_pipeline.run(spark, DATA).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
