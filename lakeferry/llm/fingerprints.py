"""Order MinHash fingerprints, which tell texts apart by edit distance.

A text is a sequence of k-mers, runs of ``K`` pieces. Each k-mer is numbered by how often it
has come before, so that repetitions count. Their hashes are dealt into ``CELLS`` cells; the
``KEPT`` smallest of every cell are put back into the order they have in the text and hashed
together. Two texts agree in a cell if they share its smallest k-mers in the same order, so
moved passages cost likeness as well as changed ones.

Everything is one DataFrame expression over a text; no rows are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.common import bound, partitions

K = 3
CELLS = 64
KEPT = 2
#: Pieces are words of up to 12 characters. Longer runs, as in texts without spaces, have one
#: piece from every character on, so an edit changes only the pieces around it.
WORD = r"(?<!\S)\S{1,12}(?!\S)"
PIECE = rf"(?=({WORD}|\S{{1,4}}))(?:{WORD}|\S)"
#: Bits for a piece's place, below the hash, and for the hash, below the cell.
PLACE_BITS, HASH_BITS = 24, 33


def _above(value: Column, bits: int) -> Column:
    return F.shiftright(value, bits)


def _packed(high: Column, bits: int, place: Column) -> Column:
    """``bits`` bits of a hash over a place."""
    return F.shiftleft(high.bitwiseAND(F.lit((1 << bits) - 1)), PLACE_BITS) + place.cast("long") % (1 << PLACE_BITS)


def _kmers(pieces: Column) -> Column:
    """All k-mers' hashes with their places, sorted; a shorter text is one k-mer."""
    runs = F.greatest(F.size(pieces) - K, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), runs), lambda at: _packed(F.xxhash64(*[F.get(pieces, at + k) for k in range(K)]), 38, at))
    return F.when(F.size(pieces) > 0, F.sort_array(hashes)).otherwise(F.array().cast("array<bigint>"))


def _numbered(kmers: Column) -> Column:
    """Hashes of k-mers with their number of earlier occurrences, sorted by cell and hash.

    Equal k-mers stand side by side in order of place, so the number is the distance to the
    first of them, found by bisection; most k-mers occur once and need one comparison.
    """
    def earlier(value: Column, at: Column) -> Column:
        same = lambda back: F.coalesce(_above(F.get(kmers, at - back), PLACE_BITS) == _above(value, PLACE_BITS), F.lit(False))
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(PLACE_BITS))])
        return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda found, step: F.when(same(found + step), found + step).otherwise(found))).otherwise(F.lit(0))

    number = lambda value, at: _packed(F.xxhash64(_above(value, PLACE_BITS), earlier(value, at)), 39, value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
    return F.sort_array(F.transform(kmers, number))


def _cell(value: Column) -> Column:
    return _above(value, PLACE_BITS + HASH_BITS)


def _signature(numbered: Column) -> Column:
    """For each cell with any k-mer: the cell, and the hash of its smallest in text order."""
    place = lambda value: value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    kmer = lambda value: _above(value, PLACE_BITS)

    def together(value: Column, at: Column) -> Column:
        later = F.get(numbered, at + 1)
        pair = F.when(F.coalesce(_cell(later) != _cell(value), F.lit(True)), F.xxhash64(kmer(value)))
        pair = pair.when(place(value) < place(later), F.xxhash64(kmer(value), kmer(later))).otherwise(F.xxhash64(kmer(later), kmer(value)))
        first = F.coalesce(_cell(F.get(numbered, at - 1)) != _cell(value), F.lit(True))
        return F.when(first, F.shiftleft(_cell(value), 32) + pair.bitwiseAND(F.lit((1 << 32) - 1)))

    return F.array_compact(F.transform(numbered, together))


def signature(text: Column) -> Column:
    """A text's signature, an array of bigint; empty for null, empty and blank texts."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1))
    return bound(pieces, lambda own: bound(_kmers(own), lambda kmers: bound(_numbered(kmers), _signature)))


def fingerprint(signature: Column) -> Column:
    """The signature as text: ten hexadecimal digits for each cell in use."""
    return F.array_join(F.transform(signature, lambda value: F.lpad(F.lower(F.hex(value)), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of cells in use by either text on which both agree; 1 for two empty ones."""
    cells = lambda signature: F.transform(signature, lambda value: F.shiftright(value, 32))
    used = F.size(F.array_union(cells(a), cells(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def cuts_below(value: Column, cuts: list[float]) -> Column:
    """How many of the sorted ``cuts`` are below a value, found by bisection."""
    held = F.split(F.lit(",".join(map(repr, cuts))), ",").cast("array<double>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(held, found + step - 1) < value, found + step).otherwise(found))


def with_next(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, Window]:
    """Add ``next``, the text after each in descending order of ``key``; after the last
    comes the first. Rows are dealt into ranges of keys, and each range also gets a copy of
    the first row of the range that follows (``copied``), so no range looks into another.
    """
    parts = 4 * partitions(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text).alias("tie"))
    cuts = sorted(set(rows.select(F.col("key").cast("double")).approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)))
    part = cuts_below(F.col("key"), cuts) if cuts else F.lit(0)
    rows = rows.withColumn("part", F.when(F.col("key").isNull(), -1).otherwise(part))
    first = rows.groupBy("part").agg(F.min(F.struct(-F.col("key"), "tie")).alias("first")).orderBy(F.desc("part")).collect()  # one row per range
    heads = [(before["part"], None if row["first"][0] is None else -row["first"][0], row["first"][1]) for before, row in zip(first, first[1:] + first[:1], strict=True)]
    heads = F.broadcast(docs.sparkSession.createDataFrame(heads, "to int, head long, head_tie long"))
    same = F.col("key").eqNullSafe(F.col("head")) & F.col("tie").eqNullSafe(F.col("head_tie"))
    copies = rows.join(heads, same).select("key", "text", "tie", F.col("to").alias("part"), F.lit(True).alias("copied"))
    order = Window.partitionBy("part").orderBy("copied", F.desc_nulls_last("key"), "tie")
    return rows.withColumn("copied", F.lit(False)).unionByName(copies).withColumn("next", F.lead("text").over(order)), order


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the start
    of the next document's.

    Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``
    and the likeness of the text's fingerprint to the edited text's (``near_edited``) and to
    the next document's (``near_next``). Null texts count as empty; rows with equal keys are
    ordered by a hash of their texts; null keys come last.
    """
    rows, order = with_next(docs, key, text)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next", F.lit(1), half))
    rows = rows.withColumn("edited", F.when(~F.col("copied"), edited)).select("part", "key", "tie", "copied", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), signature(F.col("text")).alias("own"), signature(F.col("edited")).alias("other"))
    rows = rows.withColumn("next", F.lead("own").over(order)).where("not copied")
    return rows.select(
        F.col("key").alias(key), "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
