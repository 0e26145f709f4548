"""A training corpus from raw documents, in five stages.

Each stage takes what its forerunner kept, written as Parquet and read again, so a stopped run loses one
stage at most. The last stage returns tokens; all others return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_warehouse.llm.byte_pairs import encode_texts
from arrivals_warehouse.llm.credentials import secret_spans, without_secrets
from arrivals_warehouse.llm.mixing import mix_sources
from arrivals_warehouse.llm.near_copies import near_copies
from arrivals_warehouse.llm.outliers import quality_outliers
from arrivals_warehouse.llm.queries import rank_file
from arrivals_warehouse.llm.storage import stored
from arrivals_warehouse.operators import never_broadcast
from arrivals_warehouse.session import new_output_dir


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a stored unique key for each row, and the key's name, which no other column has.

    Ids can be null or repeated, so they can't tell which row a verdict belongs to.
    """
    key = max(docs.columns, key=len) + "_key"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the fixed rules or lie far from the bulk of their language and source."""
    keyed, key = with_key(docs)
    return keyed.join(never_broadcast(quality_outliers(keyed, key).where("kept").select(key)), key, "left_semi").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest id; a null id comes last."""
    keyed, key = with_key(docs)
    groups = near_copies(keyed, id_column=key).select(key, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without"), F.col("doc_id").alias("number"), F.col(key).alias("row"))
    first = keyed.select(key, "doc_id").join(never_broadcast(groups), key).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(never_broadcast(first.select(F.col("first.row").alias(key))), key, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; no document is dropped."""
    keyed, key = with_key(docs)
    found = secret_spans(keyed, key).where(F.size("spans") > 0).select(F.col(key).alias("of"), F.col("spans").alias("found"))
    spans = F.coalesce(found["found"], F.array().cast(found.schema["found"].dataType))
    text = without_secrets(keyed["text"], spans)
    new = {"text": text.alias("text"), "n_chars": F.char_length(text).cast("long").alias("n_chars")}
    return keyed.join(never_broadcast(found), keyed[key] == found["of"], "left").select(*(new.get(c, keyed[c]) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that large sources weigh less than they are large.

    Id and text together decide on the number of copies, so that rows without an id don't all share one.
    """
    number = max(docs.columns, key=len) + "_key"
    return mix_sources(docs.withColumn(number, F.xxhash64("doc_id", "text")), id_column=number).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token numbers of each document."""
    return encode_texts(docs, rank_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's output."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
