"""Fast operators against plain versions of the same rules, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeferry.llm import decontaminate, fingerprints, language, licenses


def spark_hash(*values: str | int | None, width: int = 8) -> int:
    """Spark's xxhash64 of texts and whole numbers, which have ``width`` bytes; unsigned."""
    seed = 42
    for value in values:
        if value is not None:
            seed = xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(width, "little"), seed)
    return seed


def plain_signature(text: str) -> list[int]:
    pieces = [m.group(1) for m in re.finditer(fingerprints.PIECE, text, re.ASCII)]
    seen, cells = Counter(), defaultdict(list)
    for place in range(max(1, len(pieces) - 2) if pieces else 0):
        kmer = spark_hash(*pieces[place : place + 3]) % 2**38
        numbered = xxh64_intdigest(seen[kmer].to_bytes(4, "little"), spark_hash(kmer)) % 2**39
        seen[kmer] += 1
        cells[numbered >> 33].append((numbered, place))
    found = []
    for cell in sorted(cells):
        least = sorted(sorted(cells[cell])[:2], key=lambda kept: kept[1])
        found.append((cell << 32) + spark_hash(*[kmer for kmer, _ in least]) % 2**32)
    return found


def test_signatures_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = ["", " ", "one", "one two", "a b c " * 50, "no-spaces-at-all" * 9, "é😀 " * 7, " ".join(rng.choices("abc", k=400)), " ".join(str(rng.random()) for _ in range(900))]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string").select("at", fingerprints.signature(F.col("text"))).collect()
    assert {r[0]: r[1] for r in rows} == {k: plain_signature(t) for k, t in enumerate(texts)}


def test_cuts_below_equal_a_count(spark):
    for n in (1, 2, 7, 8, 1000):
        cuts = [k * 1.5 for k in range(n)]
        rows = spark.range(-3, 1600, 7).select("id", fingerprints.cuts_below(F.col("id"), cuts)).collect()
        assert [r[1] for r in rows] == [sum(c < r[0] for c in cuts) for r in rows]


def test_leaks_equal_a_comparison_at_every_place(spark):
    """With three words in all, many texts come close to an item by chance."""
    rng = random.Random(2)
    items = {k: rng.choices("abc", k=rng.randint(6, 17)) for k in range(12)}
    texts = {k: rng.choices("abc", k=rng.randint(0, 40)) for k in range(150)}

    def leaked(item: list[str], text: list[str]) -> bool:
        length = min(decontaminate.WINDOW, len(item))
        for shift in range(-len(item), len(text)):
            agree = [0 <= k + shift < len(text) and text[k + shift] == word for k, word in enumerate(item)]
            if any(sum(agree[k : k + length]) >= decontaminate.AGREE * length for k in range(len(item) - length + 1)):
                return True
        return False

    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{key} long, text string")
    found = {r["doc_id"]: r["items"] or [] for r in decontaminate.mark(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    want = {k: [i for i, item in items.items() if leaked(item, text)] for k, text in texts.items()}
    assert 0 < sum(map(bool, want.values())) < len(texts) and found == want


def test_places_of_licence_phrases_equal_a_search_at_every_word(spark):
    rng = random.Random(3)
    vocabulary = [*{w for phrase in licenses.PHRASES for w in phrase.split()}, "other"]
    texts = [rng.choice([" ", ", ", "-\n"]).join(rng.choices(vocabulary, k=200)) for _ in range(20)]
    texts += [f"{a}{gap}{b}" for a in licenses.PHRASES for b in licenses.PHRASES for gap in (" ", "", "é")]
    rows = licenses.scan_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(row)[1:6] == want


def test_fast_reading_equals_the_steps():
    network = language.Network(["a", "b"], seed=3)
    codes = np.random.default_rng(4).integers(0, 256, (language.WINDOW, 9))
    for side in ("forward", "backward"):
        states = np.empty((language.WINDOW, language.HIDDEN, 9), np.float32)
        network.read(codes, side, states)
        for t, *_, after in network.steps(codes, side):
            np.testing.assert_allclose(states[t], after, atol=1e-3)
