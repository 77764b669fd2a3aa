"""Groups of near duplicates by the Jaccard likeness of their word shingles.

1. One hash function: every text keeps the ``SKETCH`` smallest hashes of its shingle set.
   Texts with equal sets form one class and are compared once.
2. Inverted lists of the retained values bring classes together. Alike classes share many
   values, so each class need only be listed under its rarest ones: a passage that stands in
   a third of all texts brings nobody together by itself.
3. The sketch of two classes' union estimates their likeness and drops most pairs.
4. The rest are confirmed on the full shingle sets, read from the texts.

Large groups aren't compared pair by pair. Every list is led by the class with the fewest
values of its own, which stands nearest to the middle of a group, and the others are compared
with it. Classes that are then still in different groups meet in lists of their full sets:
there, without a sketch's error, a text that differs too much from all others is in no list.
They are compared with one class per list first. Those that are still in other groups than
classes beside them are described by their differences from a common leader. Two sets that
aren't linked with the leader themselves, or only one of them, can only be linked if they share
enough of these differences, so they meet in lists of shared differences, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common import ship_code, stored
from lakeferry.llm.pretokens import LONG, batches, powers, strong_hash

SHINGLE = 5
SKETCH = 64
#: Links: at least this many hundredths of the union are shared.
PERCENT = 75
#: Alike classes share this part of their retained values at the least: 5.7 standard
#: deviations below the expected 0.75.
SHARED = 0.44
#: Pairs with a lower estimate are dropped: 4.6 standard deviations below 0.75.
ESTIMATE = 0.5

#: Set sizes of linked texts are at most this many bands apart.
BANDS = 4


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; none for white space, and the same for A to Z and a to z."""
    values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[0x41:0x5B] = values[0x61:0x7B]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


BYTE_VALUES = _byte_values()


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Words are runs without ASCII white
    space; fewer than ``SHINGLE`` words are one shingle, none give an empty set."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    values = BYTE_VALUES[data]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    up, down = powers(len(data))
    sums = np.add.reduceat(values * up, starts) * down[starts]
    for k in np.flatnonzero(ends - starts > LONG).tolist():
        sums[k] = strong_hash(values[starts[k] : ends[k]])
    words = _mix(sums + (ends - starts).astype(np.uint64))
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        sums[: len(words) - k] = sums[: len(words) - k] * np.uint64(0xD1342543DE82EF95) + words[k:]
    hashes = _mix(sums)
    bounds = np.searchsorted(starts, np.append(0, np.cumsum([len(t) + 1 for t in encoded])) + 1)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(hashes[a : b - SHINGLE + 1]))
        else:
            short = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for word in words[a:b]:
                    short = short * np.uint64(0xD1342543DE82EF95) + word
            sets.append(_mix(np.array([short], np.uint64)) if b > a else np.zeros(0, np.uint64))
    return sets


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets, null for empty ones),
    ``text_hash`` and ``sketch`` for every row."""
    ship_code(docs.sparkSession)

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, "text"):
            sets = shingle_sets(run.column("text").to_pylist())
            same = [int(_mix(np.bitwise_xor.reduce(_mix(s + np.uint64(1)), keepdims=True) + np.uint64(len(s)))[0].view(np.int64)) if len(s) else None for s in sets]
            least = [np.sort(s.view(np.int64))[:SKETCH] for s in sets]
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.int64()), run.column("text_hash"), pa.array(least, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "text_hash", "sketch"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(add, "doc_id long, n_shingles long, same long, text_hash long, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """``value``, ``same``, ``n`` and ``alone`` (how many values no other has): every class under its rarest retained values that
    others have too, as many as it takes to meet every class that shares enough of them."""
    values = classes.select("same", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    shared = values.join(common, "value").groupBy("same", "n", "kept").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("shared"))
    needed = F.col("kept") - F.floor(F.col("kept") * SHARED).cast("int") + 1
    alone = F.col("kept") - F.size("shared")
    rarest = F.slice("shared", F.lit(1), F.greatest(needed - alone, F.lit(0)))
    return shared.select("same", "n", alone.alias("alone"), F.explode(rarest.getField("value")).alias("value"))


def full_lists(classes: DataFrame) -> DataFrame:
    """Inverted lists of full shingle sets (``same``, ``n``, ``group``, ``shingles``).

    Linked sets share at least PERCENT / (100 + PERCENT) of their sizes' sum, so they meet in
    the rarest shingles that either can do without. The closer the sizes, the fewer these are:
    a class is listed for each ``other`` band of sizes on its own."""
    values = classes.select("same", "n", "group", F.explode("shingles").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    shared = values.join(common, "value").groupBy("same", "n", "group").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("shared"))
    step = (100 / PERCENT) ** (1 / BANDS)
    banded = shared.withColumn("band", F.floor(F.log(step, F.col("n"))).cast("int"))
    banded = banded.withColumn("other", F.explode(F.sequence(F.col("band") - BANDS, F.col("band") + BANDS)))
    smallest = F.greatest(F.col("n") * PERCENT / 100, F.pow(F.lit(step), F.col("other")))
    overlap = F.ceil((F.col("n") + smallest) * PERCENT / (100 + PERCENT) - 1e-6)
    banded = banded.withColumn("alone", F.col("n") - F.size("shared"))
    rarest = F.slice("shared", F.lit(1), F.greatest(F.col("n") - overlap + 1 - F.col("alone"), F.lit(0)).cast("int"))
    return banded.select("same", "n", "group", "alone", "band", "other", F.explode(rarest.getField("value")).alias("value"))


def estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with ``likely``, the share of common values in the sketch of both
    sets' union, where that is high enough."""
    own = lambda name: classes.select(F.col("same").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    both = pairs.join(own("a"), "a").join(own("b"), "b")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(union, F.col("sketch_a")), F.col("sketch_b")))
    return both.select("a", "b", (common / F.size(union)).alias("likely")).where(F.col("likely") >= ESTIMATE)


def texts_of(some: DataFrame, classes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``same`` and a ``text`` for the classes in ``some``."""
    wanted = some.join(classes.select("same", "text_hash"), "same")
    rows = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    return stored(rows.join(wanted, "text_hash").groupBy("same").agg(F.first("text").alias("text")), "near-texts")


def with_shingles(texts: DataFrame) -> DataFrame:
    """``same`` and its full set of ``shingles``."""

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(run.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([run.column("same"), pa.array(sets, pa.list_(pa.int64()))], ["same", "shingles"])

    return texts.select("same", "text").mapInArrow(add, "same long, shingles array<long>")


def with_texts(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The pairs ``a`` and ``b`` with ``text_a`` and ``text_b``."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct(), classes, docs, text)
    own = lambda name: texts.select(F.col("same").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.select("a", "b").join(own("a"), "a").join(own("b"), "b")


def set_pairs(frame: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Runs of rows from ``with_texts``, each with the shingle sets of its pairs."""
    for run in batches([frame], "text_a", 500_000):
        yield run, list(zip(*(shingle_sets(run.column(c).to_pylist()) for c in ("text_a", "text_b")), strict=True))


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The pairs that are linked by their full shingle sets."""

    def check(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for run, sets in set_pairs(frame):
                linked = []
                for a, b in sets:
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
                yield run.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return stored(with_texts(pairs, classes, docs, text).mapInArrow(check, "a long, b long"), "near-links")


def differences(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """How each class ``a`` differs from its leader ``b``: the shingles that only one of them has
    (``apart``), their ``weight`` (100 for one that the class lacks, PERCENT for one of its own)
    and by how much it is ``over`` the weight of a linked class.

    Two classes of one leader are linked if and only if the weights of both, less 100 + PERCENT for every
    difference that they share, aren't over it."""

    def compare(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for run, sets in set_pairs(frame):
                apart = [np.setxor1d(a, b, assume_unique=True).view(np.int64) for a, b in sets]
                shared = [(len(a) + len(b) - len(d)) // 2 for (a, b), d in zip(sets, apart, strict=True)]
                weight = [100 * (len(b) - s) + PERCENT * (len(a) - s) for (a, b), s in zip(sets, shared, strict=True)]
                over = [w - (100 - PERCENT) * len(b) for (_, b), w in zip(sets, weight, strict=True)]
                yield pa.RecordBatch.from_arrays([run.column("a"), run.column("b"), pa.array(weight, pa.int64()), pa.array(over, pa.int64()), pa.array(apart, pa.list_(pa.int64()))], ["a", "b", "weight", "over", "apart"])

    return stored(with_texts(pairs, classes, docs, text).mapInArrow(compare, "a long, b long, weight long, over long, apart array<long>"), "near-differences")


def sharing_pairs(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of classes in different ``groups`` that may share enough of their
    ``differences`` from one leader to be linked.

    One of them isn't linked with the leader. The other must then share more than its weight
    allows, and so must differ from the leader in the same way: copies with changes of their own
    are in no list, however many there are."""
    gain = 100 + PERCENT
    values = rows.select("a", "b", "weight", "over", F.explode("apart").alias("value"))
    common = values.groupBy("b", "value").agg(F.count("*").alias("held")).where("held > 1")
    shared = values.join(common, ["b", "value"]).groupBy("a", "b", "weight", "over").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("shared"))
    group = lambda name: groups.select(F.col("same").alias(name), F.col("group").alias(f"group_{name}"))
    shared = stored(shared.join(group("a"), "a").join(group("b"), "b"), "near-shared")

    def listed(some: DataFrame, least: Column, names: dict[str, str]) -> DataFrame:
        rarest = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - least + 1, F.lit(0)).cast("int"))
        kept = [F.col(old).alias(new) for old, new in names.items()]
        return some.select("b", *kept, F.size("shared").alias(f"most_{names['a']}"), F.explode(rarest.getField("value")).alias("value"))

    outside = listed(shared.where("over > 0 and group_a != group_b"), F.greatest(F.ceil(F.col("over") / 100), F.lit(1)), {"a": "x", "over": "over", "group_a": "group_x"})
    others = listed(shared, F.floor(F.col("weight") / gain) + 1, {"a": "y", "weight": "weight", "group_a": "group_y"})
    enough = F.col("over") + F.col("weight") <= gain * F.least("most_x", "most_y")
    met = outside.join(others, ["b", "value"]).where((F.col("group_x") != F.col("group_y")) & enough)
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``same`` and ``group`` for every end of a link: equal groups for connected ends.

    In every round all groups join their smallest neighbour, and links within a group go, so
    the rounds grow with the logarithm of the longest chain at most in practice."""
    ends = links.select(F.explode(F.array("a", "b")).alias("same")).distinct()
    groups = stored(ends.withColumn("group", F.col("same")), "near-groups")
    open_links = links
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).where("to < from")
        joins = stored(joins, "near-joins")
        # Follow one step further at once: the neighbour may itself join another group.
        further = joins.select(F.col("from").alias("to"), F.col("to").alias("next"))
        joins = stored(joins.join(further, "to", "left").select("from", F.coalesce("next", "to").alias("to")), "near-joins")
        moved = lambda rows, name: rows.join(joins.withColumnRenamed("from", name), name, "left").withColumn(name, F.coalesce("to", name)).drop("to")
        groups = stored(moved(groups, "group"), "near-groups")
        open_links = stored(moved(moved(open_links, "a"), "b").where("a != b").distinct(), "near-open")
    return groups


def led_pairs(lists: DataFrame, fits: Column) -> DataFrame:
    """Each class with the leaders of its lists: the pairs grow with the lists and not with
    their squares."""
    leaders = lists.groupBy("value").agg(F.min(F.struct("alone", "same", "n")).alias("lead"))
    leaders = leaders.select("value", F.col("lead.same").alias("other"), F.col("lead.n").alias("other_n"))
    near = lists.join(leaders, "value").where((F.col("same") != F.col("other")) & fits)
    return near.select(F.col("same").alias("a"), F.col("other").alias("b")).distinct()


def regrouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists with every class's present ``group``; unlinked classes are their own."""
    return lists.join(groups, "same", "left").withColumn("group", F.coalesce("group", "same"))


def unsettled(lists: DataFrame) -> DataFrame:
    """``same``, ``n`` and ``group`` of all classes that share a list with another group."""
    mixed = lists.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return lists.join(mixed, "value", "left_semi").select("same", "n", "group").distinct()


def one_of_each_list(lists: DataFrame) -> DataFrame:
    """One row per full list, of a class that differs from list to list."""
    taken = F.min(F.struct(F.xxhash64("same", "value").alias("turn"), "same", "n", "group")).alias("taken")
    return lists.groupBy("value", "band", "other").agg(taken).select("value", "band", "other", "taken.same", "taken.n", "taken.group")


def met_pairs(lists: DataFrame, others: DataFrame, fits: Column) -> DataFrame:
    """Pairs of a class (``a``) and one of ``others`` (``b``) that meet in a full list and are
    in different groups."""
    other = others.select("value", F.col("other").alias("band"), F.col("band").alias("other"), F.col("same").alias("b"), F.col("n").alias("other_n"), F.col("group").alias("other_group"))
    near = lists.join(other, ["value", "band", "other"]).where((F.col("group") != F.col("other_group")) & fits)
    return near.select(F.col("same").alias("a"), "b").distinct()


def led_classes(lists: DataFrame) -> DataFrame:
    """Each class (``a``) with the leaders (``b``) of its full lists that hold several groups."""
    key = [F.col("value"), F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high")]
    lists = lists.select(*key, "same", "group", "alone")
    leaders = lists.groupBy("value", "low", "high").agg(F.min(F.struct("alone", "same")).alias("lead"), F.min("group").alias("first"), F.max("group").alias("last"))
    leaders = leaders.where("first < last").select("value", "low", "high", F.col("lead.same").alias("b"))
    return lists.join(leaders, ["value", "low", "high"]).where("same != b").select(F.col("same").alias("a"), "b").distinct()


def group_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    key that is reachable over links, itself included) and ``kept`` (whether that is its own).

    Texts without a word are linked with nothing. Rows with equal keys are kept or dropped
    together; a null key is kept only where its group has no other. ``docs`` is read
    repeatedly, so it should be a stored table.
    """
    rows = stored(sketches(docs, key, text), "near-sketches")
    known = rows.where("same is not null")
    classes = known.groupBy("same").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.min_by("sketch", "text_hash").alias("sketch"), F.min("text_hash").alias("text_hash"))
    classes = stored(classes, "near-classes")
    lists = stored(inverted_lists(classes), "near-lists")
    fits = (F.col("n") * 100 >= F.col("other_n") * PERCENT) & (F.col("other_n") * 100 >= F.col("n") * PERCENT)

    def nearest(pairs: DataFrame) -> DataFrame:
        best = estimated(pairs, classes).groupBy("a").agg(F.max_by("b", F.struct("likely", "b")).alias("b"))
        return confirmed(stored(best, "near-likely"), classes, docs, text)

    links = nearest(led_pairs(lists, fits))
    left = stored(unsettled(regrouped(lists, components(links))), "near-unsettled")
    sets = with_shingles(texts_of(left.select("same"), classes, docs, text)).join(left, "same")
    full = stored(full_lists(sets), "near-full-lists")
    links = links.unionByName(nearest(met_pairs(full, one_of_each_list(full), fits)))
    full = stored(regrouped(full.drop("group"), components(links)), "near-full-lists")
    apart = differences(stored(led_classes(full), "near-led"), classes, docs, text)
    likely = estimated(sharing_pairs(apart, full.select("same", "group").distinct()), classes)
    links = links.unionByName(apart.where("over <= 0").select("a", "b"))
    links = links.unionByName(confirmed(stored(likely, "near-likely"), classes, docs, text))
    groups = components(links)

    members = classes.select("same", "least").join(groups, "same", "left").withColumn("group", F.coalesce("group", "same"))
    least = members.groupBy("group").agg(F.min("least").alias("component_id"))
    named = members.join(least, "group").select("same", "component_id")
    component = F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = rows.drop("sketch").join(named, "same", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
