"""Each operator applied, with production parameters, to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import bpe, decontaminate, filter_audit, fingerprints, language, licenses, near_duplicates, quality, quality_rules, token_alignment, urls
from lakeferry.llm.shards import shard_by_text
from lakeferry.llm.token_files import default_tokenizer, read_token_files, write_token_files
from lakeferry.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again."""
    return bpe.round_trip(table(spark, folder, "documents"), bpe.read_ranks(bpe.default_ranks()))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    path = scratch_path(spark, "token-files")
    with open(default_tokenizer(), encoding="utf-8") as file:
        write_token_files(table(spark, folder, "documents"), file.read(), path)
    return read_token_files(spark, path, ids=False)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight even shards, equal texts together."""
    return shard_by_text(table(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that read like those labelled as good."""
    docs = table(spark, folder, "documents")
    ratio = quality.fit(docs, table(spark, folder, "labels").where("quality = 1"))
    return quality.resample(docs, ratio).select("doc_id", "log_weight", "priority", "kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language by a network trained on four fifths of them."""
    docs = table(spark, folder, "documents")
    labelled = language.identify(docs.select("doc_id", "text"), language.train_network(docs))
    return labelled.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(table(spark, folder, "pages"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences that every document names."""
    return licenses.scan_documents(table(spark, folder, "documents")).drop("spans")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold a benchmark passage."""
    marked = decontaminate.mark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return marked.drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and the next one."""
    return fingerprints.compare_edits(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by likeness; one of each group is kept."""
    return near_duplicates.group_documents(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count what five filters remove from each source, in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by rules that rarely reject one labelled as good."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' tokens of every document."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), *token_alignment.default_tokenizers())
