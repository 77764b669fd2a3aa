"""What five quality filters remove, in every order in which they could be applied.

Filters overlap: one that comes late finds little left to remove. The audit counts, for each
part of a corpus and each order, what every filter removes, what it would have removed had
others not come first, and its fair share over all orders.

Each text is read once, by a finite-state transducer over its UTF-8 bytes: tables say, for the
present state and the next byte, what to count and where words start and end. The words go into
a hash table whose matches are verified byte by byte, so different words never count as one.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.common import ship_code, stored
from lakeferry.llm.pretokens import batches

#: A: fewer than 200 words. B: fewer than half of the words are distinct. C: capitals are more
#: than 2 % of the characters. D: holds one of ``SYMBOLS``. E: a copy of an earlier text.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
SHORT, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2

#: What the transducer reports at a byte.
STARTS, ENDS, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8, 16
OUTSIDE, INSIDE = 0, 1


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state that each byte leads to, and what is reported for a state and a byte. White
    space ends a word from any state and any other byte starts or continues one, so a byte
    alone decides the next state."""
    byte = np.arange(256)
    leads_to = np.full(256, INSIDE, np.uint8)
    leads_to[[0x20, *range(0x09, 0x0E)]] = OUTSIDE
    common = np.where((byte >= 0x41) & (byte <= 0x5A), CAPITAL, 0) | np.where((byte & 0xC0) != 0x80, POINT, 0)
    common[list(SYMBOLS)] |= SYMBOL
    reports = np.stack([common | np.where(leads_to == INSIDE, STARTS, 0), common | np.where(leads_to == OUTSIDE, ENDS, 0)])
    return leads_to, reports.astype(np.uint8)


LEADS_TO, REPORTS = _tables()


def transduce(data: np.ndarray) -> np.ndarray:
    """What the transducer reports at every byte, starting outside of a word."""
    states = np.empty(len(data), np.uint16)
    states[:1] = OUTSIDE
    states[1:] = LEADS_TO[data[:-1]]
    return REPORTS.ravel()[(states << 8) | data]


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The first place of every distinct word of each owner.

    A word's slot follows from its owner, its length and its first and last eight bytes. Words
    that don't match the first word in their slot byte by byte are dealt again among themselves.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))
    lengths = ends - starts
    spare = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    slots = (eight[starts + 8] << spare) * np.uint64(0x9E3779B97F4A7C15)
    slots ^= slots >> np.uint64(32)
    slots = (slots + (eight[ends] >> spare) + lengths.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    slots ^= slots >> np.uint64(29)
    slots = slots * np.uint64(0x94D049BB133111EB) + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    found, left = [], np.arange(len(starts))
    while len(left):
        slot, taken = pd.factorize(slots[left])
        first = np.empty(len(taken), np.int64)
        first[slot[::-1]] = left[::-1]
        found.append(first)
        other = first[slot]
        same = (owner[left] == owner[other]) & (lengths[left] == lengths[other])
        compared, against = left[same], other[same]
        size = lengths[compared]
        begin = np.cumsum(size) - size
        shift = np.arange(size.sum()) - np.repeat(begin, size)
        equal = data[np.repeat(starts[compared], size) + shift] == data[np.repeat(starts[against], size) + shift]
        same[same] = np.logical_and.reduceat(equal, begin) if len(begin) else True
        left = left[~same]
    return np.concatenate(found) if found else left


def failures(texts: list[str | None]) -> tuple[np.ndarray, list[bytes]]:
    """For each text, the filters A to D that it fails, one bit each, and a digest."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"".join([b"\n" + t for t in encoded]) + b"\n", np.uint8)
    heads = np.cumsum([0, *[len(t) + 1 for t in encoded]])[:-1]
    reports = transduce(data)
    starts, ends = np.flatnonzero(reports & STARTS), np.flatnonzero(reports & ENDS)
    owner = np.searchsorted(heads, starts, "right") - 1
    words = np.bincount(owner, minlength=len(texts))
    distinct = np.bincount(owner[distinct_words(data, starts, ends, owner)], minlength=len(texts))
    total = lambda kind: np.add.reduceat((reports[:-1] & kind) != 0, heads, dtype=np.int64)
    points = total(POINT) - 1
    fails = (words < SHORT, 100 * distinct < LEAST_DISTINCT * words, 100 * total(CAPITAL) > MOST_CAPITALS * points, total(SYMBOL) > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails)), [hashlib.blake2b(t, digest_size=16).digest() for t in encoded]


def judged(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """``key``, ``part``, ``failed`` (filters A to D) and ``digest`` for every row."""
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))

    def judge(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, "text"):
            failed, digests = failures(run.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([run.column("key"), run.column("part"), pa.array(failed), pa.array(digests)], ["key", "part", "failed", "digest"])

    added = [T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    return rows.mapInArrow(judge, T.StructType([*rows.drop("text").schema, *added]))


def cells(rows: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, E included: ``n``, and how many of them are
    ``good`` and ``toxic``.

    Of each text, the row with the smallest key is no copy. Equal texts fail the same of the
    other filters, so counting all rows and the first of each text is enough; no row looks for
    its copies, however many there are.
    """
    kind = ["part", "failed", "good", "toxic"]
    copy = F.lit(1 << FILTERS.index("E"))
    every = rows.groupBy(*kind).agg(F.count("*").alias("n"))
    first = rows.groupBy("digest").agg(F.min(F.struct("key", *kind)).alias("first")).groupBy("first.part", "first.failed", "first.good", "first.toxic").agg(F.count("*").alias("n"))
    moved = every.withColumn("failed", F.col("failed").bitwiseOR(copy)).unionByName(first)
    moved = moved.unionByName(first.withColumn("failed", F.col("failed").bitwiseOR(copy)).withColumn("n", -F.col("n")))
    return moved.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, the filter at that step being the order's
    letter: ``part``, ``filter_order``, ``step`` and the counts ``kept`` after it, ``removed`` by
    it, ``redundant`` (failing it, but removed before), ``unique_fails`` (failing nothing else),
    ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and ``shapley``, what the
    filter removes summed over all orders.

    Null texts count as empty, null parts as the part ''. Of rows with equal texts and equal
    smallest keys, one is the first; a null key comes before all others. Documents without a label
    are neither good nor toxic; repeated labels of a key are joined, any one counts. An empty table
    gives no rows; other columns of both tables are ignored.
    """
    flag = lambda name: F.max((F.col(name) == 1).cast("int")).alias("good" if name == "quality" else name)
    marks = labels.groupBy(F.col(key).alias("key")).agg(flag("quality"), flag("toxic"))
    rows = judged(docs, key, text, part).join(marks, "key", "left").fillna(0, ["good", "toxic"])
    parts = cells(stored(rows, "audited")).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    steps = []
    for order in itertools.permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        steps += [{"filter_order": "".join(order), "step": k + 1, "own": bit, "before": sum(bits[:k])} for k, bit in enumerate(bits)]
    orders = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    rows = parts.select("part", "cells", F.inline(orders))

    def total(which: Callable[[Column], Column], value: Callable[[Column], Column] = lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("cells", which), F.lit(0).cast("long"), lambda a, c: a + value(c))

    fails = lambda c, filters: c["failed"].bitwiseAND(F.col(filters)) != 0
    removed = lambda c: fails(c, "own") & ~fails(c, "before")
    # A document falls to the first of the filters it fails, and each of them comes first equally often.
    share = lambda c: (c["n"] * math.factorial(len(FILTERS)) / F.bit_count(c["failed"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total(lambda c: ~fails(c, "own") & ~fails(c, "before")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda c: fails(c, "own") & fails(c, "before")).alias("redundant"),
        total(lambda c: c["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"),
        total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        total(lambda c: fails(c, "own"), share).alias("shapley"),
    )
