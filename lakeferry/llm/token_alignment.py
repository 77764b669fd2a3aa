"""Links between the tokens that two tokenizers cut the same texts into.

Tokenizer A is a byte-level BPE (tokenizers library), B a SentencePiece model. Both give every
text the same bytes, cut differently. Two sparse matrices, in compressed rows, say which bytes
each token covers; the product of the one and the other's transpose has an entry for each pair
of tokens that overlap. Places where tokens of both end cut the bytes into groups, and the
product of token-by-group matrices has the pairs that share a group, however large it is.

How many documents link two ids is counted over the whole corpus. Blocks of documents carry
each of their linked id pairs once: pairs are counted by a shuffle and return to the blocks,
while texts and tokens stay where they are.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.bpe import pack, unpack
from lakeferry.llm.common import ship_code, stored
from lakeferry.llm.pretokens import batches
from lakeferry.llm.token_files import Encoder

#: Characters of text per block, if a single text isn't longer.
BLOCK = 2_000_000
#: Terms of a matrix product that are held at once, if a single row hasn't more.
TERMS = 4_000_000

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, n_pairs int"


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has the entries from ``starts[i]`` to
    ``starts[i + 1]``, each with its column and value."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def compressed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
    """The matrix with these entries; entries of one place are added up."""
    width = int(columns.max(initial=0)) + 1
    places = rows * width + columns
    if (places[1:] < places[:-1]).any():
        order = np.argsort(places, kind="stable")
        places, values = places[order], values[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.zeros(0, np.int64)
    rows, columns = np.divmod(places[first], width)
    starts = np.append(0, np.cumsum(np.bincount(rows, minlength=n_rows)))
    return Rows(starts, columns, np.add.reduceat(values, first) if len(first) else values)


def product(a: Rows, b: Rows) -> Rows:
    """The matrix product, by Gustavson's method: each row of the result is the sum of those
    rows of ``b`` that the row's entries in ``a`` name, multiplied by the entries."""
    terms = (b.starts[1:] - b.starts[:-1])[a.columns]
    before = np.append(0, np.cumsum(terms))
    n_rows, done, parts = len(a.starts) - 1, 0, []
    while done < n_rows:
        limit = before[a.starts[done]] + TERMS
        end = max(done + 1, int(np.searchsorted(before[a.starts], limit, "right")) - 1)
        low, high = a.starts[done], a.starts[end]
        size = terms[low:high]
        at = np.arange(size.sum()) + np.repeat(b.starts[a.columns[low:high]] - before[low:high] + before[low], size)
        rows = np.repeat(np.repeat(np.arange(end - done), np.diff(a.starts[done : end + 1])), size)
        parts.append(compressed(rows, b.columns[at], b.values[at] * np.repeat(a.values[low:high], size), end - done))
        done = end
    if not parts:
        return Rows(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    shifts = np.append(0, np.cumsum([len(p.columns) for p in parts]))
    starts = np.concatenate([p.starts[:-1] + s for p, s in zip(parts, shifts, strict=False)] + [shifts[-1:]])
    return Rows(starts, np.concatenate([p.columns for p in parts]), np.concatenate([p.values for p in parts]))


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, and those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


@functools.lru_cache(2)
def _bytes_a(content: str) -> pa.Array:
    """The bytes of every id of tokenizer A."""
    from tokenizers import Tokenizer

    own, characters = Tokenizer.from_str(content), _byte_characters()
    return pa.array([bytes(characters[c] for c in own.id_to_token(i)) for i in range(own.get_vocab_size())], pa.binary())


@functools.lru_cache(2)
def _pieces(model: bytes):
    """Tokenizer B and the bytes of its every id."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece = lambda i: bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i) else own.id_to_piece(i).replace("▁", " ").encode()
    return own, pa.array([piece(i) for i in range(own.get_piece_size())], pa.binary())


@functools.lru_cache(1)
def _decimals(size: int) -> pa.Array:
    """All ids in decimal, four times: followed by a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(size)], pa.large_string())


class Tokens(NamedTuple):
    """The tokens of several texts, end to end: ids, sizes in bytes, and tokens per text."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def of(self, chosen: np.ndarray) -> Tokens:
        """The same, with no tokens for texts that aren't chosen."""
        kept = np.repeat(chosen, self.counts)
        return Tokens(self.ids[kept], self.sizes[kept], np.where(chosen, self.counts, 0).astype(np.int64))


def tokens(ids: np.ndarray, counts: np.ndarray, table: pa.Array, texts: list[bytes]) -> tuple[Tokens, np.ndarray]:
    """The tokens, and which texts they give back byte by byte."""
    found = table.take(pa.array(ids))
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset :][: len(ids) + 1].astype(np.int64)
    cuts = (offsets if len(ids) else np.zeros(1, np.int64))[np.append(0, np.cumsum(counts))].tolist()
    joined = memoryview(found.buffers()[2] or b"")
    intact = np.array([bytes(joined[a:b]) == t for a, b, t in zip(cuts, cuts[1:], texts, strict=False)], bool)
    return Tokens(ids.astype(np.int64), np.diff(offsets) if len(ids) else np.zeros(0, np.int64), counts), intact


class Alignment(NamedTuple):
    """Aligned texts: per text the numbers of groups, links and overlaps and a digest of its
    groups; and each text's linked id pairs, with the links of each."""

    groups: np.ndarray
    links: np.ndarray
    overlaps: np.ndarray
    digests: list[str]
    pairs_per_text: np.ndarray
    pair_a: np.ndarray
    pair_b: np.ndarray
    pair_links: np.ndarray


def align(a: Tokens, b: Tokens, n_ids: int) -> Alignment:
    """Align the tokens of texts that both tokenizers cut into the same bytes."""
    texts, end_a, end_b = np.arange(len(a.counts)), np.cumsum(a.sizes), np.cumsum(b.sizes)
    n_bytes = int(end_a[-1]) if len(end_a) else 0
    text_a, text_b = np.repeat(texts, a.counts), np.repeat(texts, b.counts)
    per_text = lambda rows, values=None: np.bincount(rows, values, len(texts)).astype(np.int64)

    covers = Rows(np.append(0, end_a), np.arange(n_bytes), np.ones(n_bytes, np.int64))
    covered = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(end_b)), b.sizes), np.ones(n_bytes, np.int64))
    overlaps = per_text(text_a, np.diff(product(covers, covered).starts))

    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    owners, row = np.unique(text_a * n_ids + a.ids, return_inverse=True)
    in_groups = compressed(row, group_a, np.ones(len(row), np.int64), len(owners))
    linked = product(in_groups, compressed(group_b, b.ids, np.ones(len(group_b), np.int64), len(cuts)))
    pairs = np.repeat(owners, np.diff(linked.starts))

    # Every group's ids of A, then those of B; groups and sides are told apart by what follows.
    side = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(side, kind="stable")
    side, owner = side[order], np.concatenate([text_a, text_b])[order]
    last, closing = np.ones(len(side), bool), np.ones(len(side), bool)
    last[:-1], closing[:-1] = side[1:] != side[:-1], owner[1:] != owner[:-1]
    follows = np.where(closing, 3, np.where(last, 1 + side % 2, 0))
    written = _decimals(n_ids).take(pa.array(follows * n_ids + np.concatenate([a.ids, b.ids])[order]))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[written.offset :] if len(side) else np.zeros(1, np.int64)
    ends, data = offsets[np.append(0, np.cumsum(a.counts + b.counts))].tolist(), memoryview(written.buffers()[2] or b"")
    digests = [hashlib.sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)]
    return Alignment(
        per_text(text_a[np.searchsorted(end_a, cuts)]), per_text(pairs // n_ids, linked.values), overlaps, digests,
        per_text(pairs // n_ids), pairs % n_ids, linked.columns, linked.values,
    )


def default_tokenizers() -> tuple[str, bytes]:
    """The contents of both tokenizers' files in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_blocks(docs: DataFrame, first: str, second: bytes, key: str, text: str) -> DataFrame:
    """One row per block of documents: what is known of each document, the block's distinct
    linked id pairs with the number of its documents that have them, and which pairs each
    document has, by number."""
    ship_code(docs.sparkSession)

    def work(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, encoder = TaskContext.get().partitionId() << 32, Encoder(first)
        table_a, (processor, table_b) = _bytes_a(first), _pieces(second)
        n_ids = max(len(table_a), len(table_b))
        for run in batches(frames, "text", BLOCK):
            texts = run.column("text").to_pylist()
            plain = [f" {t}" if t else "" for t in texts]
            wanted = [t.encode() for t in plain]
            ids, lengths = encoder.encode(plain, 0)
            a, whole_a = tokens(np.delete(ids, np.cumsum(lengths) - 1), lengths - 1, table_a, wanted)
            pieces = processor.encode([t or "" for t in texts], num_threads=1)
            counts = np.array([len(p) for p in pieces], np.int64)
            b, whole_b = tokens(np.fromiter((i for p in pieces for i in p), np.int64, counts.sum()), counts, table_b, wanted)
            a, b = a.of(whole_a & whole_b), b.of(whole_a & whole_b)
            found = align(a, b, n_ids)
            pairs, number, held = np.unique(found.pair_a * n_ids + found.pair_b, return_inverse=True, return_counts=True)
            columns = [run.column("doc_id"), a.counts, b.counts, found.groups, found.links, found.overlaps, found.digests, found.pairs_per_text.astype(np.int32)]
            names = [c.split()[0] for c in DOCUMENT.split(", ")]
            documents = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
            distinct = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // n_ids, pairs % n_ids, held)], ["a", "b", "held"])
            whole = lambda items: pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)
            packed = [pa.array([pack(x)]) for x in (number, found.pair_links)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), whole(documents), whole(distinct), *packed], ["block", "documents", "pairs", "numbers", "links"])
            block += 1

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, f"block long, documents array<struct<{DOCUMENT}>>, pairs array<struct<a int, b int, held int>>, numbers binary, links binary")


def align_tokenizers(docs: DataFrame, first: str, second: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every text, and weigh the links by the whole corpus.

    ``first`` is the content of a byte-level BPE tokenizer's JSON file, ``second`` that of a
    SentencePiece model file. The first reads each text after a space, as the second puts one
    there itself. Returns one row per row of ``docs``: ``doc_id``; ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that share a group); ``n_best``, the links whose
    id pair is linked in the most documents of all pairs of its A id, ties included;
    ``count_sum``, for all links the number of documents that link their ids;
    ``groups_sha256``; and ``n_overlaps`` (pairs of tokens that share a byte).

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no
    tokens: all their counts are 0 and the digest is ''. Repeated rows and keys count each time;
    null keys stay null; other columns are ignored. An empty table gives no rows.
    """
    blocks = stored(aligned_blocks(docs, first, second, key, text), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode("pairs").alias("number", "pair")).select("block", "number", "pair.*")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("held").alias("total")), "linked-ids")
    # One row per id of the first tokenizer at most, so its vocabulary bounds what is sent.
    most = F.broadcast(counts.groupBy("a").agg(F.max("total").alias("most")))
    known = pairs.select("block", "number", "a", "b").join(counts, ["a", "b"]).join(most, "a")
    weights = known.groupBy("block").agg(F.collect_list(F.struct("number", "total", (F.col("total") == F.col("most")).alias("best"))).alias("weights"))
    joined = blocks.drop("pairs").join(weights, "block", "left").select("documents", "numbers", "links", "weights")

    def weigh(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for row in range(frame.num_rows):
                documents = frame.column("documents")[row].values
                numbers, links = (unpack(frame.column(c)[row].as_py()).astype(np.int64) for c in ("numbers", "links"))
                total, best = np.zeros((2, len(numbers)), np.int64)
                if len(numbers):
                    weights = frame.column("weights")[row].values
                    order = np.argsort(weights.field("number").to_numpy())
                    total = weights.field("total").to_numpy()[order][numbers] * links
                    best = weights.field("best").to_numpy(zero_copy_only=False)[order][numbers] * links
                ends = np.append(0, np.cumsum(documents.field("n_pairs").to_numpy()))
                per_text = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[ends]))
                yield pa.RecordBatch.from_arrays([*[documents.field(c) for c in names[:5]], per_text(best), per_text(total), documents.field("groups_sha256"), documents.field("n_overlaps")], names)

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long"
    names = [c.split()[0] for c in result.split(", ")]
    return joined.mapInArrow(weigh, result)
