"""Each stage of the corpus pipeline on documents of which the right ones are known."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeferry.llm import bpe

STAGES = dict(corpus_pipeline.STAGES)
FIELDS = "doc_id long, text string, lang string, source string"
WORDS = [f"w{k}" for k in range(60)]


def keys(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def odd_rows(spark):
    # Made-up rows: nothing, no letter, and a repeated row without a key.
    return spark.createDataFrame([(-1, None, "en", "s"), (-2, "", "en", "s"), (-3, "12 !?", None, None)] + [(None, " ".join(WORDS), None, None)] * 2, FIELDS)


@pytest.fixture(scope="module")
def corpus(spark, sf001, odd_rows):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return docs.unionByName(odd_rows.select("doc_id", "text", "lang", "source"), allowMissingColumns=True)


def test_documents_without_a_known_language_go(spark, sf001, corpus):
    kept = STAGES["language"](spark, corpus, sf001)
    assert kept.columns == corpus.columns
    known = corpus.where("lang is not null and doc_id >= 0 and length(text) > 0")
    assert kept.where("doc_id < 0").count() == 0
    assert known.join(kept, "doc_id", "left_semi").count() >= 0.99 * known.count()


def test_good_documents_stay(spark, sf001, corpus):
    kept = STAGES["quality"](spark, corpus, sf001)
    assert kept.columns == corpus.columns and kept.where("doc_id in (-1, -2)").count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    known = corpus.join(labels, "doc_id").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {r[0]: r[1] for r in known.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0)))).collect()}
    assert share[1] > 0.97 and share[0] < 0.3


def test_one_of_each_group_stays(spark, sf001, odd_rows):
    near = [*WORDS[:30], "changed", *WORDS[31:]]
    docs = odd_rows.unionByName(spark.createDataFrame([(5, " ".join(near), None, None), (6, "something else", None, None), (6, "something else", None, None)], FIELDS))
    kept = STAGES["near duplicates"](spark, docs, sf001)
    assert kept.columns == docs.columns
    found = keys(kept)
    assert [k for k in found if k not in (None, 5)] == [-1, -2, -3, 6] and len(found) == 5


def test_documents_with_a_benchmark_passage_go(spark, tmp_path, odd_rows):
    item = " ".join(WORDS[20:40])
    spark.createDataFrame([(1, item), (2, None), (3, "else")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_rows.unionByName(spark.createDataFrame([(5, f"before {item} after", None, None), (6, "something else", None, None)], FIELDS))
    kept = STAGES["benchmark passages"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and keys(kept) == [-1, -2, -3, 6]


def test_token_ids_give_back_the_texts(spark, sf001, odd_rows):
    library = bpe._encoding(bpe.read_ranks(bpe.default_ranks()))
    rows = STAGES["token ids"](spark, odd_rows, sf001).collect()
    assert len(rows) == 5 and all(r["intact"] is not False for r in rows)
    assert {r["doc_id"]: r["ids"] for r in rows} == {r["doc_id"]: library.encode_ordinary(r["text"] or "") for r in odd_rows.collect()}


@pytest.mark.parametrize("name", list(STAGES))
def test_no_documents(spark, sf001, odd_rows, name):
    assert STAGES[name](spark, odd_rows.limit(0), sf001).count() == 0
