"""Runnable jobs over a folder of input tables, one for each operator of this subpackage.

Each job takes a session and the folder that holds the Parquet tables, applies an
operator to a whole table and returns short digests of the operator's full output,
so that two runs or two implementations can be compared without moving the texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_warehouse.llm.byte_pairs import decode_tokens, encode_texts
from arrivals_warehouse.llm.centroids import clustered
from arrivals_warehouse.llm.mixing import mix_sources
from arrivals_warehouse.llm.near_copies import near_copies
from arrivals_warehouse.llm.nearest import nearest_neighbours
from arrivals_warehouse.llm.outliers import quality_outliers
from arrivals_warehouse.llm.credentials import FORMATS, secret_spans, spans_text
from arrivals_warehouse.llm.resampling import resampled
from arrivals_warehouse.llm.suffix_array import remove_repeated_bytes
from arrivals_warehouse.llm.suffix_tree import remove_repeated_passages
from arrivals_warehouse.llm.token_files import read_token_files, token_folder, write_token_files
from arrivals_warehouse.llm.toxicity import toxicity


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those removed as repeats of 20 words or more, and a digest of the rest."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its bytes, those removed as repeats of 100 bytes or more, and a digest of the rest."""
    kept = remove_repeated_bytes(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_outlier_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text statistics and whether it passes the fixed and the multivariate rules."""
    return quality_outliers(documents(spark, tables_dir))


def sources_mixed_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated so that large sources weigh less than they are large, in random order."""
    return mix_sources(documents(spark, tables_dir))


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A tokenizer's rank file, by default from the folder that TOKENIZER_DIR names; it is bounded by its vocabulary."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its token numbers and of the bytes decoded from them."""
    ranks = rank_file()
    decoded = decode_tokens(encode_texts(documents(spark, tables_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back, per document, its place and a checksum of its tokens."""
    tokenizer = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    texts = documents(spark, tables_dir)
    read = read_token_files(write_token_files(texts, tokenizer, token_folder(texts)))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def secrets_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its credentials by format and all spans, also of strings that only one source has."""
    found = secret_spans(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"] < len(FORMATS))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its set size and its group of texts that share 85 per cent of their three-word shingles."""
    return near_copies(documents(spark, tables_dir), shingle=3, similarity=85)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much its words resemble the benchmark texts, and its rank among the tenth that is drawn."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resampled(documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its cluster among 40, its distance from the centroid, and a digest of the centroid."""
    found = clustered(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its toxicity by a model that learned from two thirds of the labels; held_out marks the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    found = toxicity(documents(spark, tables_dir), labels)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
