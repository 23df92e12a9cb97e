"""Preparation of a training corpus, from raw documents to token files.

Each stage takes (spark, documents, folder), where `folder` holds the tables,
and returns a DataFrame. `run` stores what a stage keeps and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, toxicity
from vitrine.llm.mixing import mix_sources, repeat_taken
from vitrine.llm.near_dedup import drop_near_duplicates
from vitrine.llm.token_files import read_token_documents, write_token_files
from vitrine.session import new_work_root


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not find toxic; it learns from all labelled ones."""
    model, thresholds = toxicity.train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score_documents(documents, model)
    return scored.where(~toxicity.is_toxic(thresholds)).select(*documents.columns)


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return drop_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontamination.drop_leaked(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_taken(documents, mix_sources(documents, weights=[3, 1, 2]))


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return what they hold of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    to = new_work_root(spark, "tokens")
    write_token_files(documents, to, tokenizer)
    return read_token_documents(spark, to).withColumn("folder", F.lit(to))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each stage's result is stored once and read again."""
    root = new_work_root(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{root}/{number}")
        documents = spark.read.parquet(f"{root}/{number}")
    return documents
