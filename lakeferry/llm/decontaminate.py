"""Finds benchmark passages in training texts, also where single words were replaced.

Spaced seeds: every run of a few words is hashed under fixed masks that leave some
positions out, so a replaced word spoils only the seeds that look at it. Seeds that a text
shares with a benchmark item say where to lay the two side by side; the words around are
then compared one by one. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common import bound, stored

#: A leak is a run of ``WINDOW`` item words (the whole item if shorter) of which at least
#: ``AGREE`` stand in the text at the same distances.
WINDOW = 13
AGREE = 0.8
#: Word positions that count, for items of so many words or more. Wherever the words stand that
#: ``AGREE`` lets differ, one of an item's seeds looks at none of them. Shorter items aren't sought:
#: a few common words stand in many clean texts. ``short_items`` lists them.
MASKS = {13: ("11011011", "11100111", "11010011"), 6: ("1111", "11011")}
#: Seeds of the benchmark are sent to every task up to this many; more are joined by shuffle.
SENT_SEEDS = 500_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(tokens: Column, masks: Sequence[str]) -> Column:
    """Hashes of the runs that start at each word, one mask after the other; null where too few
    words are left."""
    def under(mask: str) -> Column:
        picked = [k for k, used in enumerate(mask) if used == "1"]
        return F.transform(tokens, lambda _, at: F.when(at + len(mask) <= F.size(tokens), F.xxhash64(F.lit(mask), *[F.get(tokens, at + k) for k in picked])))

    return F.concat(*[under(m) for m in masks])


def exploded_seeds(rows: DataFrame, text: str, key: str, masks: Sequence[str]) -> DataFrame:
    """One row per seed of each text: the key, ``seed`` and the run's first word ``at``. The
    outer explode matters: for the plain one, Spark computes all seeds a second time as a
    filter on the scan."""
    runs = rows.select(key, bound(words(F.col(text)), lambda tokens: seeds(tokens, masks)).alias("seeds"))
    found = runs.select(key, (F.size("seeds") / len(masks)).cast("int").alias("runs"), F.posexplode_outer("seeds").alias("at", "seed"))
    return found.select(key, "seed", F.expr("at % runs").alias("at")).where("seed is not null")


def best_window(item: Column, tokens: Column, shift: Column) -> Column:
    """The best share of agreeing words in any window of an item laid at ``shift``."""
    length = F.least(F.lit(WINDOW), F.size(item))
    agrees = F.transform(item, lambda word, at: F.coalesce(word == F.get(tokens, at + shift), F.lit(False)).cast("int"))
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    windows = lambda values: F.array_max(F.transform(F.sequence(F.lit(1), F.size(values) - length + 1), lambda first: total(F.slice(values, first, length))))
    return bound(agrees, windows) / length


def short_items(benchmark: DataFrame, item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Items with fewer words than are sought, null and empty texts included: ``item`` and ``n_words``."""
    return benchmark.select(F.col(item).alias("item"), F.size(words(F.col(item_text))).alias("n_words")).where(F.col("n_words") < min(MASKS))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Texts that hold a passage of the benchmark.

    Returns one row per such text, not per document: ``digest`` (see ``digest``), the sorted
    ``items`` and ``agreement``, the largest share of agreeing words in a window. The items of
    ``short_items`` are never found; null texts hold nothing; an empty table on either side gives
    no rows.
    """
    texts = docs.select(digest(F.col(text)).alias("digest"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    length, least = F.size(words(F.col("text"))), F.lit(0)
    for shortest in sorted(MASKS):
        least = F.when(length >= shortest, F.lit(shortest)).otherwise(least)
    # Texts are read only under the masks that some item needs.
    sized = items.withColumn("least", least)
    needed = [r["least"] for r in sized.select("least").distinct().collect() if r["least"]] or [WINDOW]
    sought = reduce(DataFrame.unionByName, [exploded_seeds(sized.where(F.col("least") == k), "text", "item", MASKS[k]) for k in needed]).withColumnRenamed("at", "item_at")
    if sought.count() <= SENT_SEEDS:
        sought = F.broadcast(sought)
    hits = exploded_seeds(texts, "text", "digest", [m for k in needed for m in MASKS[k]]).join(sought, "seed").select("digest", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = stored(hits.groupBy("digest", "item").agg(F.collect_set("shift").alias("shifts")), "leak-hits")
    # One copy of every text that shares a seed.
    hit_texts = texts.join(hits.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    laid = hits.join(hit_texts, "digest").join(items.withColumnRenamed("text", "item_text"), "item")
    agreement = bound(words(F.col("item_text")), lambda own: bound(words(F.col("text")), lambda tokens: F.array_max(F.transform("shifts", lambda shift: best_window(own, tokens, shift)))))
    compared = laid.select("digest", "item", agreement.alias("agreement"))
    return compared.where(F.col("agreement") >= AGREE).groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("agreement").alias("agreement"))


def digest(text: Column) -> Column:
    """What equal texts share; null for null."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))


def mark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaked`` (whether the text holds a benchmark passage), ``items`` (which ones,
    else null) and ``agreement`` to every row; columns of these names are replaced."""
    new = ("leaked", "items", "agreement")
    found = find_leaks(docs, benchmark, text)
    rows = docs.select(*[c for c in docs.columns if c not in new], digest(F.col(text)).alias("__digest"))
    marked = rows.join(found, F.col("__digest") == F.col("digest"), "left").drop("__digest", "digest")
    return marked.withColumn("leaked", F.col("items").isNotNull())
