"""The corpus operators bound to the tables of a folder.

Each job takes a SparkSession and the folder that holds the tables, and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, mixing, pii, secrets, toxicity
from vitrine.llm.collocations import collocations
from vitrine.llm.embedding_dedup import near_embeddings
from vitrine.llm.embedding_whitening import in_steps, whiten
from vitrine.llm.language_model import score_texts
from vitrine.llm.near_dedup import near_duplicates
from vitrine.llm.piece_tokens import decode_texts, encode_texts
from vitrine.llm.substring_dedup import remove_repeats
from vitrine.llm.token_files import read_token_documents, write_token_files
from vitrine.session import new_work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, 150% of the corpus in size, takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=[3, 1, 2])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, folder, "documents")))


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of all documents, written as Arrow files in a new shared folder and read back."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    to = new_work_root(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), to, tokenizer)
    return read_token_documents(spark, to)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, also re-parameterised ones."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training by the document's number."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model, thresholds = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(documents.select("doc_id", "text", "lang"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        toxicity.is_toxic(thresholds).alias("toxic_for_language"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that start earlier in the corpus."""
    kept = remove_repeats(_table(spark, folder, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document; the first of a class is kept."""
    classes = near_duplicates(_table(spark, folder, "documents"), similarity=0.8)
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more; the first of those connected is kept."""
    found = near_embeddings(_table(spark, folder, "embeddings"), cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return pii.personal_data_report(pii.find_personal_data(_table(spark, folder, "documents")))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; a seventh of them is held out of training by the document's number."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(_table(spark, folder, "documents"), learn_from=~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])


def piece_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Piece ids of all documents and the texts that they decode to, as digests."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    coded = decode_texts(encode_texts(_table(spark, folder, "documents"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest uncorrelated axes."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", in_steps(F.col("embedding")).alias("steps"))
    return whiten(vectors, most=32).withColumn("deviation", F.col("deviation").cast("long"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"), least=10, inside_percent=50, most=2000)
