"""The measures and the binomial test against plain versions, and the guarantee on held-out rows."""

import math
import random
import re

from pyspark.sql import functions as F

from lakeferry.llm import quality_rules as rules

DOCS = "doc_id long, text string, lang string, kept int"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a " * 40, "a b c d e f g h i a b c d e f g h", "x\ny\nx\n \nx \n\n", "<p>#1 & 漢字 😀</p>", "1 2 3 4 5 6 7 8 " * 3 + "end"]
    texts += [" ".join(draw.choice("abc") for _ in range(draw.randrange(60))) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, None, 0) for k, t in enumerate(texts)], DOCS)
    found = {r[0]: tuple(r[1:]) for r in rules.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {k: plain_measures(t or "") for k, t in enumerate(texts)}


def test_binomial_probabilities(spark):
    cases = [(k, n, p) for n in (1, 19, 20, 21, 60, 900, 5000) for k in (0, 1, 7, 20, 80) for p in (0.02, 0.3) if k <= n * p]
    for p in (0.02, 0.3):
        own = [(k, n) for k, n, q in cases if q == p]
        for r in spark.createDataFrame(own, "k long, n long").select("k", "n", rules.at_most(F.col("k"), F.col("n"), p).alias("p")).collect():
            exact = sum(math.comb(r.n, i) * p**i * (1 - p) ** (r.n - i) for i in range(r.k + 1))
            assert math.isclose(r.p, exact, rel_tol=1e-9)


def test_junk_goes_and_few_good_documents_do(spark):
    """Two strata have labels enough to learn from, one hasn't. All texts are made up."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("etaoinshr") for _ in range(draw.randrange(2, 10)))
    good = [(k, " ".join(word() for _ in range(60)), ("de", None)[k % 2], 9) for k in range(2400)]
    few = [(k, " ".join(word() for _ in range(60)), "fr", 9) for k in range(2400, 2430)]
    junk = [(k, " ".join(word() + "$$" for _ in range(60)), ("de", None, "fr")[k % 3], 9) for k in range(3000, 3060)]
    docs = spark.createDataFrame([*good, *few, *junk], DOCS)
    labels = spark.createDataFrame([(k,) for k in [*range(1600), *range(2400, 2430), 9999]], "doc_id long")
    found = {r.doc_id: r for r in rules.judge(docs, labels).collect()}
    lost = [k for k, *_ in good if not found[k].kept]
    assert len(found) == 2490 and len(lost) <= rules.RISK * len(good)
    assert all(found[k].kept for k, *_ in few)
    assert all(found[k].kept == (lang == "fr") for k, _, lang, _ in junk)
    assert not any(r.base_failed for r in found.values())


def test_no_labels_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long")
    docs = spark.createDataFrame([(None, "word " * 5, "de", 1), (7, " ".join(map(str, range(30))), "de", 1), (7, None, None, 1)], DOCS)
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in rules.judge(docs, none).collect()) == [(0, 5, False), (7, 0, False), (7, 30, True)]
    assert rules.judge(docs.limit(0), none).count() == 0
