"""Near duplicates, fingerprints, leaks and shards against brute force on small rows."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import decontaminate, fingerprints, near_duplicates
from lakeferry.llm.pretokens import Pieces
from lakeferry.llm.shards import shard_by_text


def made_up(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a group of close copies, a chain of linked ones, a passage shared by
    unlike texts, exact copies, and odd rows."""
    base, passage = made_up(1, 60), made_up(2, 25)
    found = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 60, 3)]
    found += [" ".join(made_up(3, 120)[k : k + 80]) for k in range(0, 40, 8)]
    found += [" ".join([*made_up(10 + k, 20), *passage]) for k in range(15)]
    return [*found, None, "", " \n", "One two", "one TWO", "one", found[0], found[0].upper()]


def brute_force(texts: dict[int, str | None]) -> set[tuple]:
    """The rows of ``group_documents``, from a comparison of all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    group, before = {i: i for i in sets}, None
    while before != group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(100 - i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, same string")
    want = brute_force({100 - i: t for i, t in enumerate(texts)})
    assert {tuple(r) for r in near_duplicates.group_documents(docs).collect()} == want
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def edited_copies(n: int) -> dict[int, str]:
    """Made-up copies of one text, most with as many changes as make or break a link. Some share
    a change, some lack words."""
    rng, base = random.Random(7), made_up(8, 100)
    found = {}
    for i in range(n):
        words = list(base)
        for _ in range(rng.choice([1, 2, 2, 3, 3, 4])):
            words[rng.randrange(len(words))] = rng.choice(["shared", "common", f"own{i}", f"own{i}"])
        for _ in range(rng.choice([0, 0, 1, 3])):
            del words[rng.randrange(len(words))]
        found[i] = " ".join(words)
    return found


def test_copies_near_the_threshold_equal_brute_force(spark):
    copies = edited_copies(150)
    docs = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    want = brute_force(copies)
    assert len({r[2] for r in want}) > 20
    assert {tuple(r) for r in near_duplicates.group_documents(docs).collect()} == want


def test_runs_with_less_than_a_shingle(spark):
    """A task may get a few words in all: they are one shingle."""
    words = ["one", "two", "three", "four", "five", "six"]
    sizes = [[len(s) for s in near_duplicates.shingle_sets([" ".join(words[:n])])] for n in range(7)]
    assert sizes == [[0], [1], [1], [1], [1], [1], [2]]
    docs = spark.createDataFrame([(3, "one two"), (2, "One TWO")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.group_documents(docs).collect())) == [(2, 1, 2, True), (3, 1, 2, False)]


def test_long_words_with_colliding_sums():
    """These two words of 2,048 letters have equal rolling hashes of 64 bits for any odd base."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    pair = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    first, second = near_duplicates.shingle_sets(pair)
    assert first[0] != second[0]
    assert len(Pieces(pair).distinct) == 2


def test_leaks_are_found_despite_a_replaced_word(spark):
    item = made_up(5, 30)
    replaced = [*item[:12], "other", *item[13:]]
    filler = made_up(6, 300)
    rows = [(1, " ".join([*filler, *item, *filler])), (2, " ".join([*filler[:7], *replaced])), (3, " ".join(filler)), (4, None), (5, ""), (6, " ".join(item[:7])), (7, " ".join(random.Random(1).sample(item, 30))), (1, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit("clash"))
    benchmark = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    found = sorted((r["doc_id"], r["leaked"], r["items"]) for r in decontaminate.mark(docs, benchmark).collect())
    assert found == [(1, True, [9]), (1, True, [9]), (2, True, [9]), (3, False, None), (4, False, None), (5, False, None), (6, False, None), (7, False, None)]


def test_fingerprints_of_edited_texts(spark):
    texts = {5: " ".join(made_up(1, 200)), 4: " ".join(made_up(1, 200)), 3: None, 2: "é😀" * 30, 1: " ".join(made_up(2, 90))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fingerprints.compare_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for at, key in enumerate(order):
        text, after = texts[key] or "", texts[order[(at + 1) % len(order)]] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (rows[key]["n_chars"], rows[key]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[5]["fingerprint"] == rows[4]["fingerprint"] and rows[5]["near_next"] == 1
    assert 0 < rows[5]["near_edited"] < 1 and rows[1]["near_next"] < 0.1
    assert fingerprints.compare_edits(docs.limit(0)).count() == 0


def test_order_and_repetition_change_a_signature(spark):
    words = made_up(4, 100)
    pairs = [(" ".join(words), " ".join(words[50:] + words[:50])), ("a b c " * 9, "a b c " * 3)]
    likeness = fingerprints.likeness(fingerprints.signature(F.col("a")), fingerprints.signature(F.col("b")))
    moved, repeated = (r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(likeness).collect())
    assert 0.3 < moved < 1 and repeated < 1


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"copy {i % 9}" for i in range(60)] + ["hot"] * 90 + [None, ""] + [f"alone {i}" for i in range(101)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_by_text(docs).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    of = {r["doc_id"]: r["shard"] for r in rows}
    cut = sum(len({of[i] for i in range(60) if i % 9 == k}) > 1 for k in range(9))
    assert len(rows) == len(texts) and cut <= 3
    assert shard_by_text(docs.limit(0)).count() == 0


def test_only_groups_larger_than_a_shard_are_cut(spark):
    sizes = {"third": 270, "large": 90, "half": 50, "tenth": 80, **{f"small {k}": 3 for k in range(20)}}
    texts = [name for name, n in sizes.items() for _ in range(n)] + [f"alone {i}" for i in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_by_text(docs).collect()
    used = {name: len({r["shard"] for r in rows if texts[r["doc_id"]] == name}) for name in sizes}
    assert len(rows) == 800 and used == {name: 3 if name == "third" else 1 for name in sizes}


def test_one_more_character_leaves_a_text_without_spaces_alike(spark):
    # Made-up text of random Chinese characters.
    text = "".join(random.Random(1).choices([chr(c) for c in range(0x4E00, 0x5200)], k=3000))
    likeness = fingerprints.likeness(fingerprints.signature(F.col("a")), fingerprints.signature(F.col("b")))
    other = "".join(random.Random(2).choices(text, k=3000))
    near, far = (r[0] for r in spark.createDataFrame([(text, "新" + text), (text, other)], "a string, b string").select(likeness).collect())
    assert near > 0.9 and far < 0.1


def test_leaks_are_found_wherever_the_allowed_words_differ(spark):
    items, rows = {n: [f"{w}{n}" for w in made_up(n, n)] for n in range(6, 14)}, []
    for n, item in items.items():
        for places in itertools.combinations(range(n), n // 5):
            rows.append((n, " ".join(["before", *["other" if k in places else w for k, w in enumerate(item)], "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontaminate.mark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert len(found) == len(rows) and all(r["items"] == [r["doc_id"]] for r in found)


def test_very_short_items_are_listed_and_not_sought(spark):
    """A common word in the benchmark must not mark every text."""
    benchmark = spark.createDataFrame([(1, "The"), (2, None), (3, "one two three four five"), (4, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "The end"), (2, "so one two three four five six."), (3, "one two three four five")], "doc_id long, text string")
    assert sorted(map(tuple, decontaminate.short_items(benchmark).collect())) == [(1, 1), (2, 0), (3, 5)]
    found = {r["doc_id"]: r["items"] for r in decontaminate.mark(docs, benchmark).collect()}
    assert found == {1: None, 2: [4], 3: [4]}
    assert decontaminate.mark(docs, benchmark.limit(0)).where("leaked").count() == decontaminate.mark(docs.limit(0), benchmark).count() == 0
