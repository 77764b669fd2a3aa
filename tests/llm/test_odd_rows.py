"""Operators on tables that repeat rows, lack keys and have columns named like their results."""

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import language, licenses, quality, urls
from lakeferry.llm.fingerprints import compare_edits
from lakeferry.llm.shards import shard_by_text

# Made-up rows.
TEXTS = [(1, "under the mit license " * 3), (1, "under the mit license " * 3), (None, "the same words"), (None, "the same words"), (2, None), (3, ""), (4, "x" * 100_000)]
URLS = [(1, "x://a.com/one"), (1, "x://a.com/one"), (None, "x://b.org/" + "y" * 50_000), (2, None), (3, "")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(*t, "en") for t in TEXTS], "doc_id long, text string, lang string")
    return rows.select("*", *[F.lit("clash").alias(c) for c in ("kept", "priority", "log_weight", "lang_pred", "score", "shard", "slot", "labels", "key", "next", "part", "size")])


def repeated_rows_agree(rows, but=()):
    """Rows with the same key get the same result."""
    seen = {}
    for row in rows:
        own = {k: v for k, v in row.asDict().items() if k not in but}
        if own["doc_id"] in (1, None):
            assert seen.setdefault(own["doc_id"], own) == own
    return len(rows)


def test_documents(spark, docs):
    ratio = quality.fit(docs, spark.createDataFrame([(1,), (None,)], "doc_id long"))
    drawn = quality.resample(docs, ratio).collect()
    assert repeated_rows_agree(drawn) == len(TEXTS) and not any(r["kept"] for r in drawn if not r["text"])
    assert repeated_rows_agree(language.identify(docs, language.Network(["en", "fr"])).collect()) == len(TEXTS)
    found = licenses.scan_documents(docs).collect()
    assert repeated_rows_agree(found) == len(TEXTS) and {r["doc_id"]: r["n_base"] for r in found} == {1: 3, None: 0, 2: 0, 3: 0, 4: 0}
    shards = shard_by_text(docs).collect()
    assert repeated_rows_agree(shards, but=("shard", "slot")) == len(TEXTS)
    assert repeated_rows_agree(compare_edits(docs).collect(), but=("edited_sha256", "edited_fingerprint", "near_edited", "near_next")) == len(TEXTS)


def test_urls(spark):
    pages = spark.createDataFrame(URLS, "page_id long, url string").select("*", *[F.lit("clash").alias(c) for c in ("host", "path", "rule", "verdict")])
    rows = urls.judge(pages).collect()
    assert len(rows) == len(URLS) and len({tuple(r) for r in rows if r["page_id"] == 1}) == 1
    assert urls.judge(pages.limit(0)).count() == 0
