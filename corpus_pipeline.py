"""Prepare a document corpus for training: filter, deduplicate and pack it.

``STAGES`` runs in order; every stage reads all that the one before kept, from
Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.llm.common import table, written
from tidecast.llm.exact_dedup import drop_exact_copies
from tidecast.llm.jobs import toxicity_model
from tidecast.llm.packing import pack
from tidecast.llm.passages import remove_repeated_passages
from tidecast.llm.simhash import drop_near_copies
from tidecast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the folder's labels doesn't reject as toxic."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir, docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of close SimHash fingerprints."""
    return drop_near_copies(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each shared passage left in one of them only."""
    return remove_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents, placed in training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
