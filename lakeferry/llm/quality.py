"""Quality selection by importance resampling.

Two generative models of text, each a distribution over hashed byte n-grams, are counted:
one from documents known to be good (the target), one from the whole corpus. A document's
weight is the ratio of its likelihoods under the two, taken to ``LENGTH`` n-grams whatever
its length: else long documents, and the languages that the target holds a little more of,
would crowd out all others. Documents are drawn without replacement in proportion to their
weights by Gumbel top-k: each log weight gets Gumbel noise, and the k largest sums are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.common import ranked, ship_code
from lakeferry.llm.pretokens import batches

GRAM = 4
BUCKETS = 1 << 16
#: Added to every bucket's count in both models.
SMOOTHING = 5.0
#: Weights are those of a text of this many n-grams.
LENGTH = 100
#: Documents less likely than this under the target model, per n-gram, aren't asked for.
MARGIN = -0.3
#: The target model reads this many good documents at most.
TARGET_DOCUMENTS = 20_000


def grams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts end to end, one for each byte's end, and how many
    each text has. A text is preceded by line ends, so short ones have n-grams too."""
    encoded = [(t or "").encode() for t in texts]
    sizes = np.array([len(t) for t in encoded], np.int64)
    lead = b"\n" * (GRAM - 1)
    data = np.frombuffer(lead.join([b"", *encoded, b""]), np.uint8).astype(np.uint32)
    found = np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for k in range(GRAM):
        found |= data[k : len(data) - GRAM + 1 + k] << np.uint32(8 * k)
    found = (found * np.uint32(2654435761)) >> np.uint32(16)
    real = np.ones(len(found), bool)
    ends = np.cumsum(sizes + GRAM - 1)
    for k in range(GRAM - 1):  # n-grams that reach into the next text
        real[(ends - k - 1)[ends - k - 1 < len(found)]] = False
    return found[real], sizes


def gram_counts(docs: DataFrame, target: Column, text: str = "text") -> DataFrame:
    """``bucket``, ``all`` and ``target``: n-grams of all documents and of those where the
    condition holds. Each task adds up its own documents first."""
    ship_code(docs.sparkSession)

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for run in batches(frames, "text"):
            found, sizes = grams(run.column("text").to_pylist())
            good = np.repeat(run.column("good").to_numpy(zero_copy_only=False).astype(bool), sizes)
            totals[0] += np.bincount(found, minlength=BUCKETS)
            totals[1] += np.bincount(found[good], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, totals[:, seen])], ["bucket", "all", "target"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("good"))
    return rows.mapInArrow(count, "bucket int, all long, target long").groupBy("bucket").agg(F.sum("all").alias("all"), F.sum("target").alias("target"))


def fit(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", target_documents: int = TARGET_DOCUMENTS) -> np.ndarray:
    """The log ratio of both models for every bucket.

    ``good`` lists keys of good documents; ``target_documents`` of them at most, chosen by a
    hash, make the target model, while the corpus model counts all documents. Without any
    good text all documents weigh the same.
    """
    picked = good.select(F.col(key).alias("__good")).where("__good is not null").distinct().orderBy(F.xxhash64("__good")).limit(target_documents)
    rows = docs.select(F.col(key).alias("__key"), text).join(F.broadcast(picked), F.col("__key") == F.col("__good"), "left")
    counts = np.zeros((2, BUCKETS))
    for row in gram_counts(rows, F.col("__good").isNotNull(), text).collect():  # BUCKETS rows at most
        counts[:, row["bucket"]] = row["target"], row["all"]
    if not counts[0].any():
        return np.zeros(BUCKETS, np.float32)
    # Both models get the same smoothing at the target's size, so that n-grams too rare to
    # tell the two apart count for neither.
    target, corpus = counts[0], counts[1] * (counts[0].sum() / counts[1].sum())
    return (np.log(target + SMOOTHING) - np.log(corpus + SMOOTHING)).astype(np.float32)


def weigh(docs: DataFrame, ratio: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``log_weight`` and ``priority``, the log weight with Gumbel noise.

    The noise follows from key and text, so a rerun draws the same documents. Null and empty
    texts say nothing for either model: their log weight is minus infinity. All other columns
    are kept; columns named like the new ones are replaced.
    """
    ship_code(docs.sparkSession)
    kept = [f for f in docs.schema if f.name not in ("log_weight", "priority")]

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, text):
            found, sizes = grams(run.column(text).to_pylist())
            sums = np.append(0.0, np.cumsum(ratio[found], dtype=np.float64))
            ends = np.cumsum(sizes)
            weights = np.where(sizes > 0, LENGTH * (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1), -np.inf)
            yield pa.RecordBatch.from_arrays([*[run.column(f.name) for f in kept], pa.array(weights)], [*[f.name for f in kept], "log_weight"])

    weighed = docs.mapInArrow(add, T.StructType([*kept, T.StructField("log_weight", T.DoubleType())]))
    chance = (F.pmod(F.xxhash64(key, text, F.lit(11)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weighed.withColumn("priority", F.col("log_weight") - F.log(-F.log(chance)))


def resample(docs: DataFrame, ratio: np.ndarray, size: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``weigh`` and add ``kept``: whether a document is among the ``size`` drawn.

    By default as many are drawn as have a log ratio above ``MARGIN`` per n-gram: all but
    those that the target model finds clearly stranger than the corpus model does. Rows that are equal in key and text are kept or
    left together, which can add a few. Texts without a character are never kept.
    """
    weighed = weigh(docs, ratio, key, text)
    placed = ranked(weighed.select("priority", "log_weight", F.xxhash64(key, text).alias("tie")), [F.desc("priority"), F.col("tie")], "place", "priorities")
    if size is None:
        size = placed.where(F.col("log_weight") > LENGTH * MARGIN).count()
    last = placed.where(F.col("place") == size - 1).first()
    if last is None and size > 0:  # more are asked for than there are
        return weighed.withColumn("kept", F.col("log_weight") > float("-inf"))
    if last is None:
        return weighed.withColumn("kept", F.lit(False))
    first = (F.col("priority") > last["priority"]) | ((F.col("priority") == last["priority"]) & (F.xxhash64(key, text) <= last["tie"]))
    return weighed.withColumn("kept", first & (F.col("log_weight") > float("-inf")))
