"""Prepares a training corpus: from raw documents to token ids, in five stages.

Each stage reads what the one before it kept. All but the last return the columns of
``documents``; the last returns token ids. ``run`` writes every stage's result to the
session's shared scratch folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import bpe, decontaminate, language, near_duplicates, quality
from lakeferry.llm.common import stored
from lakeferry.llm.queries import table

#: Documents whose likeliest language has a lower probability than this are left out.
SURE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the labelled languages."""
    labelled = language.identify(docs, language.train_network(docs), predicted="__language", score="__sure")
    return labelled.where((F.col("__language") != language.UNKNOWN) & (F.col("__sure") >= SURE)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the documents that read like those labelled as good."""
    ratio = quality.fit(docs, table(spark, folder, "labels").where("quality = 1"))
    return quality.resample(docs, ratio).where("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, repeated rows included."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    kept = near_duplicates.group_documents(rows, key="__row").where("kept").select(F.col("doc_id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark")).select("digest")
    return docs.join(leaks, decontaminate.digest(F.col("text")) == F.col("digest"), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; ``intact`` tells whether the decoded ids give the same text."""
    ranks = bpe.read_ranks(bpe.default_ranks())
    rows = docs.select("doc_id", "lang", "source", "text", F.sha2("text", 256).alias("text_sha256"))
    tokens = bpe.encode(rows, ranks, keep=("doc_id", "lang", "source", "text_sha256"), decoded="decoded")
    intact = F.sha2("decoded", 256) == F.col("text_sha256")
    return tokens.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
