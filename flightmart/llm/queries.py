"""Jobs that apply the corpus operators to the whole tables of a folder.

Each takes (spark, folder) and returns one row per row of its table.
Vocabulary files are looked up in the folder that the environment variable
TOKENIZER_DIR names, unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import (
    byte_bpe, centroids, exact_dedup, fingerprints, hard_negatives, main_text, quality, secrets, shards, simhash,
    source_mix, token_counts, web_archive,
)

TOKEN_LIMIT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies apart from white space, and which copy stays."""
    return exact_dedup.copy_groups(table(spark, folder, "documents"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to packaged web archives and list the records read back from them."""
    packages = web_archive.write_packages(table(spark, folder, "pages"))
    return web_archive.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones, and whether to keep each."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("text_hash")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of TOKEN_LIMIT tokens."""
    transducer = token_counts.Transducer.read(vocabulary("word_bpe_49k.json", tokenizers))
    return token_counts.count_tokens(table(spark, folder, "documents"), transducer).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by their SimHash fingerprints."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when the last third of a text is replaced."""
    return fingerprints.edited_pairs(table(spark, folder, "documents"))


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes, by the sources' target weights."""
    return source_mix.mix_copies(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in all documents; the models of random strings learn from what the rules find."""
    docs = table(spark, folder, "documents")
    return secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again; digests stand for the ids and for the decoded bytes."""
    return encoded_digests(table(spark, folder, "documents"), tokenizers).drop("ids")


def encoded_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids, and the digests of the ids and of the text that they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.extract_main_text(table(spark, folder, "pages"), main_text.Extractor.train())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in forty clusters, with distances to their centroids."""
    return centroids.cluster(table(spark, folder, "embeddings"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    The labels of every seventh are moved on by one, as wrong labels are what such mining has to cope with.
    """
    at = lambda n: F.col("vec_id") % n == 0
    label = F.when(at(7), (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, folder, "embeddings").withColumn("label", label), at(100))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, and where it would lie among nine."""
    return shards.assign_shards(table(spark, folder, "documents"))
