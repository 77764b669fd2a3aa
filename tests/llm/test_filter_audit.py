"""The filter audit against a plain version that applies every order to every document."""

import itertools
import re
from collections import defaultdict

import numpy as np

from lakeferry.llm import filter_audit

DOCS = "doc_id long, text string, source string, key string"
LABELS = "doc_id long, quality int, toxic int"


def failed(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in seen,
    }
    return {name for name, fails in tests.items() if fails}


def plain_audit(docs, labels):
    parts, seen = defaultdict(list), set()
    for key, text, source, _ in sorted(docs):
        parts[source or ""].append((failed(text or "", seen), *labels.get(key, (None, None))))
        seen.add(text or "")
    rows = {}
    for part, items in parts.items():
        shares = defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left = items
            for step, name in enumerate(order, 1):
                removed, left = [i for i in left if name in i[0]], [i for i in left if name not in i[0]]
                shares[name] += len(removed)
                rows[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in i[0] for i in items) - len(removed), sum(i[0] == {name} for i in items),
                    sum(i[1] == 1 for i in removed), sum(i[2] == 1 for i in removed),
                )
        for (own, order, step), counts in list(rows.items()):
            if own == part:
                rows[own, order, step] = (*counts, shares[order[step - 1]])
    return rows


def result(spark, docs, labels):
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    found = filter_audit.audit(spark.createDataFrame(docs, DOCS), marks).collect()
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_every_order_equals_applying_the_filters(spark):
    long = " ".join(f"word{k}" for k in range(220))
    shout = long.upper()
    texts = [long, long, shout, "a b " * 150, f"{long} 5$", None, "", "Kurz ÄÖ 漢字 😀", "a b " * 150, long, f"{long} 5$", "\v \f", shout + "#"]
    docs = [(k, text, ("x", "y", None)[k % 3], "other") for k, text in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 3: (None, 1), 5: (1, None), 9: (1, 0), 99: (1, 1)}
    assert result(spark, docs, labels) == plain_audit(docs, labels)


def test_an_empty_table_gives_no_rows(spark):
    assert result(spark, [], {1: (1, 1)}) == {}


def test_words_in_one_slot_are_told_apart():
    """Equal lengths and equal first and last eight letters share a slot."""
    text = b" 12345678a12345678 12345678b12345678 12345678a12345678 12345678c12345678 12345678b12345678 "
    data = np.frombuffer(text, np.uint8)
    reports = filter_audit.transduce(data)
    starts, ends = (np.flatnonzero(reports & kind) for kind in (filter_audit.STARTS, filter_audit.ENDS))
    first = filter_audit.distinct_words(data, starts, ends, np.zeros(len(starts), np.int64))
    assert sorted(first.tolist()) == [0, 1, 3]
