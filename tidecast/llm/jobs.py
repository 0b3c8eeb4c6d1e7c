"""The corpus operators applied to the tables of a data folder.

Each job takes a session and the folder that holds the tables as Parquet, reads the
whole table and returns one row per document, page, piece or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.best_fit import pack_tightly
from tidecast.llm.byte_bpe import encode_documents
from tidecast.llm.common import table
from tidecast.llm.exact_dedup import exact_groups
from tidecast.llm.html_text import main_text
from tidecast.llm.kd_shards import kd_shards
from tidecast.llm.license_scan import license_scan
from tidecast.llm.packing import pack
from tidecast.llm.passages import passage_report
from tidecast.llm.simhash import simhash_groups
from tidecast.llm.top_k import top_k
from tidecast.llm.toxicity import REJECT_SCORE, score, train
from tidecast.llm.whitening import whiten

SHARDS = 16


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or carry a line that is, a known licence wording."""
    return license_scan(table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in which training sequence."""
    return pack(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    encoded = encode_documents(table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays for each document's text, and how many rows share it."""
    return exact_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passage_report(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, data_dir, "pages"))


def in_held_out_fold(doc_id: Column) -> Column:
    """The third of the ids that toxicity models are tested on, never trained."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """Weights learned from the labels outside the held-out fold."""
    return train(docs, table(spark, data_dir, "labels").where(~in_held_out_fold(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, toxicity_model(spark, data_dir, docs))
    return scored.select(
        "row.doc_id",
        F.coalesce(in_held_out_fold(F.col("row.doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(table(spark, data_dir, "embeddings"), query_where="vec_id % 50 = 0", k=5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal bytes for every document."""
    placed = kd_shards(table(spark, data_dir, "documents"), shards=SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates along the four widest directions, scaled to unit variance."""
    white = whiten(table(spark, data_dir, "embeddings"), components=4)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def tight_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in as few short sequences as possible."""
    return pack_tightly(table(spark, data_dir, "documents"))
