"""From raw documents to token ids: language, near duplicates, repeated passages, source mixture, encoding.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm import language, near_documents, pair_index_bpe, repeated_passages, source_mixture
from payhist.llm.tables import written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null languages are filled in."""
    found = language.identify_languages(docs, language.fit_languages(docs)).where("accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = written(near_documents.near_duplicates(docs).where("NOT kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each repeated passage left in one of them; what has no words left goes."""
    cut = repeated_passages.remove_repeated_passages(docs)
    return (cut.where((F.col("removed_words") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.col("removed_words") == 0, F.col("n_chars"))
                        .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it; documents without words are never taken."""
    taken = source_mixture.mix_sources(docs).where("taken > 0").select(
        "doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return (docs.join(written(taken, "taken"), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Id, source and token ids of each document."""
    return pair_index_bpe.encode_documents(docs.select("doc_id", "source", "text"), keep_text=False)


STAGES = [
    ("language ID", known_languages),
    ("near-duplicate documents", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
