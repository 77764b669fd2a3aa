"""Byte-level BPE encoding and decoding of whole corpora.

Natural text repeats its words, so every distinct word is encoded once:

1. Each task cuts its texts into pre-tokens and numbers the distinct ones of a block of
   documents; a text becomes the sequence of its words' numbers.
2. The blocks' distinct words are shuffled by word, and each word is encoded once for the
   whole corpus.
3. The token ids go back to the blocks, where every position takes the ids of its word.

Texts never travel: the shuffles carry distinct words, and word numbers by position.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.common import ship_code, struct_rows
from lakeferry.llm.pretokens import Numbering, Pieces, batches

#: How pre-tokens are cut; the pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block of documents is closed once it has this many distinct words.
BLOCK_WORDS = 1_000_000


def read_ranks(path: str) -> bytes:
    """A rank file's content; it is read where the plan is made and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(4)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@functools.lru_cache(4)
def _encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_ranks(content), special_tokens={})


@functools.lru_cache(4)
def _token_bytes(content: bytes) -> pa.Array:
    """Each id's bytes, at the id's place."""
    ranks = _ranks(content)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, split into byte planes and compressed."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(3).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _blocks(frames: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, int, pa.RecordBatch, Pieces, np.ndarray, list[str], int]]:
    """Runs of documents with their block, place in it, word numbers and new words."""
    block, seq, numbering = TaskContext.get().partitionId() << 32, 0, Numbering()
    for run in batches(frames, text):
        if len(numbering.known) >= BLOCK_WORDS:
            block, seq, numbering = block + 1, 0, Numbering()
        pieces, before, seq = Pieces(run.column(text).to_pylist()), len(numbering.known), seq + 1
        numbers, new = numbering.add(pieces)
        yield block, seq, run, pieces, numbers, new, before


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",), ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """The token ids of every text, as the tiktoken library gives without special tokens.

    Returns the ``keep`` columns, as they are, and ``ids`` (array of int), one row per
    input row. A null or empty text has no ids. Repeated rows, null keys and other columns
    with any name are harmless: rows are matched by place, never by value. ``docs`` is read
    twice, so it must be a stored table or another frame that always gives the same rows.
    With ``decoded``, the ids are decoded by the same tasks, as ``decode`` does.
    """
    ship_code(docs.sparkSession)
    keep = list(keep)
    docs = docs.select(*dict.fromkeys([*keep, text]))
    row = docs.select(*keep).schema

    def words(frames):
        for block, _, _, _, _, new, before in _blocks(frames, text):
            places = np.arange(before, before + len(new), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.string()), pa.array(np.full(len(new), block)), pa.array(places)], ["word", "block", "number"])

    def places(frames):
        for block, seq, run, pieces, numbers, _, _ in _blocks(frames, text):
            rows = pa.ListArray.from_arrays(pa.array([0, run.num_rows], pa.int32()), struct_rows(run, keep))
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([seq], pa.int32()), pa.array([pack(numbers)]), pa.array([pack(pieces.bounds)]), rows], ["block", "seq", "numbers", "values", "rows"])

    def encode_words(frames):
        """Equal words arrive one after another; each is encoded once."""
        parts, last, last_ids = [], None, []

        def flush():
            blocks = np.concatenate([p[0] for p in parts])
            order = np.argsort(blocks, kind="stable")
            cuts = np.flatnonzero(np.diff(blocks[order])) + 1
            numbers = np.concatenate([p[1] for p in parts])
            tokens = pa.chunked_array([p[2] for p in parts]).combine_chunks()
            out = []
            for own in np.split(order, cuts):
                values = tokens.take(pa.array(own))
                lengths = values.value_lengths().to_numpy()
                out.append((int(blocks[own[0]]), 0, pack(np.concatenate([numbers[own], lengths])), pack(values.flatten().to_numpy())))
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "seq", "numbers", "values"])

        for frame in frames:
            if not frame.num_rows:
                continue
            runs = frame.column("word").dictionary_encode()
            encoded = []
            for word in runs.dictionary.to_pylist():
                if word != last:
                    last, last_ids = word, _encoding(ranks).encode_ordinary(word)
                encoded.append(last_ids)
            tokens = pa.array(encoded, pa.list_(pa.int32())).take(runs.indices)
            parts.append((frame.column("block").to_numpy(), frame.column("number").to_numpy(), tokens))
            if sum(len(p[0]) for p in parts) >= 250_000:
                yield flush()
                parts = []
        if parts:
            yield flush()

    def reassemble(frames):
        """Each block's words come before its documents."""
        block, words, table = None, [], None
        for frame in frames:
            for i in range(frame.num_rows):
                if (own := frame.column("block")[i].as_py()) != block:
                    block, words, table = own, [], None
                numbers, values = (unpack(frame.column(c)[i].as_py()) for c in ("numbers", "values"))
                if frame.column("seq")[i].as_py() == 0:
                    half = len(numbers) // 2
                    words.append((numbers[:half], numbers[half:], values))
                    continue
                if table is None:
                    table = _in_order(words)
                    words = []
                tokens = table.take(pa.array(numbers))
                ends = tokens.offsets.to_numpy()[values]
                rows = frame.column("rows")[i].values
                out = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.values)
                encoded = pa.RecordBatch.from_arrays([*rows.flatten(), out], [*keep, ids])
                yield encoded if decoded is None else _join_bytes(encoded, ranks, ids, decoded)

    pieces_type = "block long, seq int, numbers binary, values binary"
    encoded = docs.mapInArrow(words, "word string, block long, number int").repartition("word").sortWithinPartitions("word").mapInArrow(encode_words, pieces_type)
    row_type = T.ArrayType(row)
    placed = docs.mapInArrow(places, T.StructType([*encoded.schema, T.StructField("rows", row_type)]))
    blocks = placed.unionByName(encoded.withColumn("rows", F.lit(None).cast(row_type)))
    result = T.StructType([*row, T.StructField(ids, T.ArrayType(T.IntegerType(), False)), *[T.StructField(decoded, T.BinaryType())] * (decoded is not None)])
    return blocks.repartition("block").sortWithinPartitions("block", "seq").mapInArrow(reassemble, result)


def _in_order(words: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Word numbers, token counts and token ids, gathered from many tasks, as one list of
    ids per word, in the order of the numbers."""
    if not words:
        return pa.array([], pa.list_(pa.int32()))
    numbers, lengths, values = (np.concatenate(x) for x in zip(*words, strict=True))
    if len(numbers) != int(numbers.max()) + 1:
        raise RuntimeError("the documents changed between two reads; store them first")
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.astype(np.int32)))
    return lists.take(pa.array(np.argsort(numbers)))


def _join_bytes(frame: pa.RecordBatch, ranks: bytes, ids: str, decoded: str) -> pa.RecordBatch:
    """Look all ids up in the table of token bytes and cut the result by row."""
    lists = frame.column(ids)
    tokens = _token_bytes(ranks).take(lists.flatten())
    if tokens.null_count:
        raise ValueError("an id has no token")
    ends = np.append(0, np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))).astype(np.int64)
    offsets = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset :][ends]
    joined = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), tokens.buffers()[2]])
    if lists.null_count:
        joined = pc.if_else(lists.is_valid(), joined, None)
    others = [(n, c) for n, c in zip(frame.schema.names, frame.columns, strict=True) if n != decoded]
    return pa.RecordBatch.from_arrays([*[c for _, c in others], joined], [*[n for n, _ in others], decoded])


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for, as binary column ``decoded``.

    The ids are looked up in the table of token bytes, whose size is the vocabulary's. Null
    ids give null; an id outside the vocabulary raises an error, as its bytes are unknown.
    """
    ship_code(encoded.sparkSession)
    schema = T.StructType([*[f for f in encoded.schema if f.name != decoded], T.StructField(decoded, T.BinaryType())])
    return encoded.mapInArrow(lambda frames: (_join_bytes(frame, ranks, ids, decoded) for frame in frames), schema)


def round_trip(docs: DataFrame, ranks: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Encode and decode every text; returns the ``keep`` columns, the number of tokens and
    digests of the ids (decimal, joined by spaces) and of the decoded bytes."""
    both = encode(docs, ranks, keep=keep, decoded="decoded")
    return both.select(
        *keep,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
