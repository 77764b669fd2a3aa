"""Shards of exactly even row counts that keep linked documents together.

Balanced label propagation: every document begins in a shard of its own choice, and linked
documents move to the shard where most of their neighbours are, as long as it has room.

1. Quotas say how many sets of each size a shard may hold. They follow from the sizes alone, the
   largest first, so that they fill all shards evenly and cut a set only if it is larger than a
   shard or than the room left in each.
2. In every round, all sets that have no place ask for the shard that most of their documents are
   in, of those with quota left for their size. The ones with most documents there move in, and
   the others ask again. Each round settles a size or uses up a shard's quota for it, so there are
   no more rounds than shards.
3. Documents without links fill what room is left in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common import bound, ranked, stored


class Quotas(NamedTuple):
    """``sets``: for each size, how many sets every shard takes. ``cuts``: the size of each set that
    is cut, and its parts (shard, rows)."""

    sets: dict[int, list[int]]
    cuts: list[tuple[int, list[tuple[int, int]]]]


def rooms(total: int, shards: int) -> list[int]:
    """Rows of each shard; they differ by one at most."""
    return [total * (k + 1) // shards - total * k // shards for k in range(shards)]


def quotas(sizes: Mapping[int, int], shards: int) -> Quotas:
    """Room for all sets, ``sizes`` having the number of sets of each size.

    Each set goes to the fullest shard that still takes it. One that fits in none fills the
    emptiest shard, and what is left of it is treated as a smaller set. As every cut fills a shard,
    there are fewer cuts than shards."""
    free = rooms(sum(size * count for size, count in sizes.items()), shards)
    found = Quotas({size: [0] * shards for size in sizes}, [])
    waiting = [(-size, -1, count) for size, count in sizes.items() if count]
    heapq.heapify(waiting)
    while waiting:
        less, cut, count = heapq.heappop(waiting)
        size = -less
        for k in sorted(range(shards), key=free.__getitem__):
            if taken := min(count, free[k] // size):
                if cut < 0:
                    found.sets[size][k] += taken
                else:
                    found.cuts[cut][1].append((k, size))
                free[k], count = free[k] - taken * size, count - taken
        if count:
            if cut < 0:
                cut = len(found.cuts)
                found.cuts.append((size, []))
                if count > 1:
                    heapq.heappush(waiting, (less, -1, count - 1))
            k = max(range(shards), key=free.__getitem__)
            found.cuts[cut][1].append((k, free[k]))
            heapq.heappush(waiting, (less + free[k], cut, 1))
            free[k] = 0
    return found


def propagate(sets: DataFrame, left: dict[int, list[int]], shards: int) -> tuple[DataFrame | None, DataFrame]:
    """Settle ``sets`` (``id``, ``n``, ``votes``: documents in each shard) under the quotas ``left``.

    Returns ``id`` and ``shard`` of all that found a place, and the sets that didn't."""
    spark, settled, waiting = sets.sparkSession, None, sets
    left = {size: list(own) for size, own in left.items()}
    while open_sizes := [(size, own) for size, own in left.items() if any(own)]:
        quota = spark.createDataFrame(open_sizes, "n long, quota array<long>")
        options = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(F.get("votes", k).alias("votes"), F.xxhash64("id", k).alias("tie"), k.alias("shard")))
        best = F.array_max(F.filter(options, lambda o: F.get("quota", o["shard"]) > 0))
        asking = waiting.join(quota, "n", "left").withColumn("best", best).select("id", "n", "votes", F.col("best.shard").alias("shard"), F.col("best.votes").alias("near"))
        placed = ranked(asking, [F.col("n"), F.col("shard"), F.desc("near"), F.col("id")], "place", "shard-round")
        # One row per size and shard: N documents have fewer sizes than the square root of 2 N.
        asked = sorted((r["n"], -1 if r["shard"] is None else r["shard"], r["count"]) for r in placed.groupBy("n", "shard").count().collect())
        start, limits = 0, []
        for size, shard, count in asked:
            taken = min(count, left[size][shard]) if shard >= 0 else 0
            if taken:
                left[size][shard] -= taken
                limits.append((size, shard, start + taken))
            start += count
        if not limits:
            break
        limit = spark.createDataFrame(limits, "n long, shard int, until long")
        decided = placed.join(limit, ["n", "shard"], "left").withColumn("in", F.coalesce(F.col("place") < F.col("until"), F.lit(False)))
        moved = decided.where("in").select("id", "shard")
        settled = moved if settled is None else settled.unionByName(moved)
        waiting = decided.where("not in").select("id", "n", "votes")
    return settled, waiting


def assign_shards(docs: DataFrame, link: Column, order: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``link`` has equal values for documents that belong together; null links nothing. A set
    of links larger than a shard is spread over several. ``order`` decides where a document
    begins; equal rows may swap places. Counts per shard differ by one at most; an empty table
    gives no rows. Every column of ``docs`` is kept; columns named ``shard`` and ``slot`` are
    replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    home = F.pmod(F.xxhash64(order), F.lit(shards)).cast("int")
    rows = docs.select(F.struct(*columns).alias("row"), link.cast("string").alias("link"), home.alias("home"), F.monotonically_increasing_id().alias("id"))
    rows = stored(rows, "shard-rows")
    total = rows.count()
    votes = lambda entries: F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.coalesce(F.get(F.filter(entries, lambda e: e["home"] == k), F.lit(0))["n"], F.lit(0)))
    near = rows.where("link is not null").groupBy("link", "home").agg(F.count("*").alias("n"))
    sets = near.groupBy(F.col("link").alias("id")).agg(F.sum("n").alias("n"), F.collect_list(F.struct("home", "n")).alias("entries")).where("n > 1")
    sets = stored(sets.select("id", "n", bound(F.col("entries"), votes).alias("votes")), "shard-sets")
    sizes = {r["n"]: r["count"] for r in sets.groupBy("n").count().collect()}
    sizes[1] = total - sum(size * count for size, count in sizes.items())
    quota = quotas(sizes, shards)

    settled, waiting = propagate(sets, {size: own for size, own in quota.sets.items() if size > 1}, shards)
    none = spark.createDataFrame([], "id string, shard int")
    # Fewer sets than shards are cut.
    cut, parts = sorted((r["n"], r["id"]) for r in waiting.select("n", "id").collect()), []
    for (_, name), (_, own) in zip(cut, sorted(quota.cuts), strict=True):
        parts.append((name, own))
    known = (none if settled is None else settled).unionByName(spark.createDataFrame([(name, -1) for name, _ in parts], none.schema))
    dealt = stored(rows.join(known.withColumnRenamed("id", "link"), "link", "left").select("row", "link", "home", "id", "shard"), "shard-sets-dealt")

    whole = dealt.where("shard >= 0").select("row", "id", "shard")
    if parts:
        start, pieces = 0, []
        for _, own in sorted(parts):
            for shard, count in own:
                pieces.append((start, shard))
                start += count
        ordered = ranked(dealt.where("shard = -1").select("row", "link", "id"), [F.col("link"), F.col("id")], "place", "shard-cuts")
        shard = F.lit(None).cast("int")
        for first, own in pieces:
            shard = F.when(F.col("place") >= first, F.lit(own)).otherwise(shard)
        whole = whole.unionByName(ordered.select("row", "id", shard.alias("shard")))
    alone = dealt.where("shard is null")
    voted = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: (k == F.col("home")).cast("long"))
    singles, _ = propagate(alone.select("id", F.lit(1).cast("long").alias("n"), voted.alias("votes")), {1: quota.sets[1]}, shards)
    if singles is not None:
        whole = whole.unionByName(alone.select("row", "id").join(singles, "id").select("row", "id", "shard"))

    placed = ranked(whole, [F.col("shard"), F.col("id")], "slot", "shard-slots")
    before = [sum(rooms(total, shards)[:k]) for k in range(shards)]
    return placed.select("row.*", "shard", (F.col("slot") - F.get(F.lit(before), F.col("shard"))).alias("slot"))


def shard_by_text(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards of even row counts, equal texts together.

    Returns ``doc_id``, ``size`` (bytes of the text, none for null, plus 1),
    ``text_crc32``, ``law`` (always ``rows``: counts at most one apart), ``shard``,
    ``slot`` and ``grown_shard`` (null: adding a shard deals all rows anew).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest"))
    dealt = assign_shards(rows, F.col("digest"), F.col("doc_id"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
