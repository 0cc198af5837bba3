"""Turn raw documents into token ids for training, in five stages.

Each stage reads what the one before it kept and writes Parquet to the shared folder, so a
lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.decontamination import without_leaks
from touchcredit.llm.jaccard_join import keep_one_of_each_group
from touchcredit.llm.piece_encoding import encode_and_decode_texts
from touchcredit.llm.quality import keep_good_documents
from touchcredit.llm.secrets import redact_secrets
from touchcredit.llm.workspace import new_folder


#: Near copies share four fifths of their passages of five words, so a few changed words do not hide a copy.
NEAR_COPY_WORDS = 5
NEAR_COPY_SIMILARITY = 80


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs, NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids, and the text that the ids decode to."""
    return encode_and_decode_texts(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", hide_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
