"""Token ids of a corpus in compressed files: patched frame-of-reference blocks.

Every ``BLOCK`` ids form a block: its minimum is subtracted, the rest is packed at the
width that fits ``FIT`` of its values, and values too wide for that are listed apart. The
blocks of a run of documents lie end to end in one row, with an index of where each starts
and of each document's length, so that a reader can fetch any document or block alone. Rows
are kept in Parquet files, which reach any store that Spark writes to.

A block is, in little-endian order: minimum (4 bytes), width (1), number of exceptions (2),
one bit plane of ``BLOCK / 8`` bytes per bit of width, then the exceptions' places (1 byte
each) and their values less the minimum (4 bytes each).
"""

from __future__ import annotations

import functools
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.common import partitions, ship_code
from lakeferry.llm.pretokens import Numbering, Pieces, batches

BLOCK = 256
FIT = 0.9
HEAD = struct.Struct("<IBH")
#: Distinct words that a task remembers the ids of, at most about this many at a time.
REMEMBERED = 500_000

FILES = "part int, run int, start long, n_ids long, doc_id array<long>, lengths array<int>, block_starts array<long>, blocks binary"


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of some ids, and the offset of each; the last is filled up with its
    last value."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    values = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    low = values.min(axis=1)
    rest = values - low[:, None]
    fitting = np.partition(rest, int(FIT * (BLOCK - 1)), axis=1)[:, int(FIT * (BLOCK - 1))]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    wide = rest >> np.minimum(widths, 31)[:, None].astype(np.uint32) > (widths == 32)[:, None]
    packed: list[bytes] = [b""] * len(values)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        planes = np.empty((len(own), width, BLOCK // 8), np.uint8)
        for bit in range(width):
            planes[:, bit] = np.packbits((rest[own] >> np.uint32(bit)).astype(np.uint8) & 1, axis=1)
        for i, plane in zip(own.tolist(), planes, strict=True):
            packed[i] = plane.tobytes()
    rows, places = np.nonzero(wide)
    cuts = np.searchsorted(rows, np.arange(len(values) + 1)).tolist()
    places, beyond = places.astype(np.uint8), rest[wide].astype("<u4")
    blocks = [
        b"".join((HEAD.pack(least, width, b - a), body, places[a:b].tobytes(), beyond[a:b].tobytes()))
        for least, width, body, a, b in zip(low.tolist(), widths.tolist(), packed, cuts, cuts[1:], strict=False)
    ]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])])


def unpack_blocks(blocks: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks at the given offsets."""
    data = np.frombuffer(blocks, np.uint8)
    heads = [HEAD.unpack_from(blocks, s) for s in starts.tolist()]
    low, widths, exceptions = (np.array(x, np.int64) for x in zip(*heads, strict=True)) if heads else [np.zeros(0, np.int64)] * 3
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        at = starts[own, None] + HEAD.size + np.arange(width * BLOCK // 8)
        planes = np.unpackbits(data[at].reshape(len(own), width, -1), axis=2)
        total = np.zeros((len(own), BLOCK), np.uint32)
        for bit in range(width):
            total |= planes[:, bit].astype(np.uint32) << np.uint32(bit)
        values[own] = total
    for i in np.flatnonzero(exceptions).tolist():
        at, n = int(starts[i] + HEAD.size + widths[i] * BLOCK // 8), int(exceptions[i])
        values[i, data[at : at + n]] = np.frombuffer(blocks, "<u4", n, at + n)
    return (values + low[:, None].astype(np.uint32)).ravel()[:count]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(2)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    # The words are cut already.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Encoder:
    """Encodes lists of texts; each distinct word is encoded once while it is remembered."""

    def __init__(self, content: str):
        self.tokenizer, self.numbering = _tokenizer(content), Numbering()
        self.table = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each closed by the end id, and their lengths."""
        if len(self.numbering.known) > REMEMBERED:
            self.numbering, self.table = Numbering(), self.table[:0]
        pieces = Pieces(texts)
        numbers, new = self.numbering.add(pieces)
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.table = pa.concat_arrays([self.table, pa.array([e.ids for e in encoded], pa.list_(pa.uint32()))])
        tokens = self.table.take(pa.array(numbers))
        ends = tokens.offsets.to_numpy()[pieces.bounds]
        return np.insert(tokens.values.to_numpy(), ends[1:], end_id), np.diff(ends) + 1


def write_token_files(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Write the ids of every text to ``path``, in ascending order of ``key``.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. Each text is
    closed by ``end_id``, so null and empty texts keep one id. Null keys come first; rows
    with equal keys are ordered by a hash of their texts. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)

    def encode_rows(frames):
        part, start, number, encoder = TaskContext.get().partitionId(), 0, 0, Encoder(tokenizer)
        for run in batches(frames, "text"):
            ids, lengths = encoder.encode(run.column("text").to_pylist(), end_id)
            blocks, starts = pack_blocks(ids)
            columns = [[part], [number], [start], [len(ids)], [run.column("doc_id")], [lengths], [starts], [blocks]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FILES.split(", ")])
            start, number = start + len(ids), number + 1

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    dealt = rows.repartitionByRange(partitions(spark), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    dealt.select("doc_id", "text").mapInArrow(encode_rows, FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """One row per document of token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and, if asked for, ``ids``."""
    ship_code(spark)
    files = spark.read.schema(FILES).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()  # one row per file
    before, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["part"]):
        before[row["part"]], total = total, total + row["n"]

    def documents(frames):
        for frame in frames:
            for row in range(frame.num_rows):
                part, start, count, keys, lengths, starts, blocks = (frame.column(c)[row] for c in ("part", "start", "n_ids", "doc_id", "lengths", "block_starts", "blocks"))
                values = unpack_blocks(blocks.as_py(), starts.values.to_numpy(), count.as_py()).astype("<u4")
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.append(0, np.cumsum(lengths))
                sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                out = [keys.values, pa.array(ends[:-1] + start.as_py() + before[part.as_py()]), pa.array(lengths), pa.array(sums, pa.int64())]
                if ids:
                    out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(out, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids
    names = [c.split()[0] for c in schema.split(", ")]
    return files.mapInArrow(documents, schema)
