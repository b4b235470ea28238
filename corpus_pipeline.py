"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has left and returns
documents again; the last returns the places of their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import jobs
from ordermart.llm.common import saved
from ordermart.llm.mixing import mixed_documents
from ordermart.llm.near_duplicates import drop_near_duplicates
from ordermart.llm.packing import added_tokens, pack
from ordermart.llm.quality_rules import drop_poor_documents
from ordermart.llm.secret_scan import mask_secrets


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts that the base check or the learned rules reject."""
    return drop_poor_documents(docs, jobs.read(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets; all documents stay."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack(docs, jobs.vocabulary(), added=added_tokens(jobs.vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; what each returns is written before the next reads it."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
