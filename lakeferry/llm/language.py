"""Language identification with a bidirectional gated recurrent network over bytes.

Text is read in windows of ``WINDOW`` bytes. One recurrent layer reads each window forwards,
another backwards; every position gets a probability for each language from both states,
and a document's probabilities are the mean over all its positions. The network is trained
here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.common import ship_code
from lakeferry.llm.pretokens import batches

WINDOW = 48
HIDDEN = 8
UNKNOWN = "und"
#: Training reads this many documents of each language at most, and this many windows of each.
TRAINING_DOCUMENTS = 2_000
TRAINING_WINDOWS = 8
LETTER = regex.compile(r"\p{L}")


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts as columns of ``WINDOW`` bytes, padded with zeros; the text
    each column is from, and how many of its bytes are real."""
    sizes = np.array([len(t) for t in texts], np.int64)
    per_text = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    filled = np.clip(sizes[owner] - place * WINDOW, 0, WINDOW)
    data = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    at = (np.cumsum(sizes) - sizes)[owner] + place * WINDOW
    columns = data[at + np.arange(WINDOW)[:, None]]
    return np.where(np.arange(WINDOW)[:, None] < filled, columns, 0), owner, filled


class Network:
    """The weights: for each direction, what a byte and what the state before it add to the
    update gate, reset gate and candidate; and what both states add to each language."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {
            "forward_bytes": small(256, 3 * HIDDEN), "forward_state": small(3 * HIDDEN, HIDDEN),
            "backward_bytes": small(256, 3 * HIDDEN), "backward_state": small(3 * HIDDEN, HIDDEN),
            "out": small(len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32),
        }

    def steps(self, codes: np.ndarray, side: str) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Every position in reading order: the state before it, both gates, the candidate
        and the state after it. Columns are windows."""
        inputs, recurrent = self.weights[f"{side}_bytes"].T, self.weights[f"{side}_state"]
        state, kept = np.zeros((HIDDEN, codes.shape[1]), np.float32), []
        for t in range(len(codes)) if side == "forward" else reversed(range(len(codes))):
            given = inputs[:, codes[t]]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (given[: 2 * HIDDEN] + recurrent[: 2 * HIDDEN] @ state))
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            candidate = np.tanh(given[2 * HIDDEN :] + recurrent[2 * HIDDEN :] @ (reset * state))
            after = state + update * (candidate - state)
            kept.append((t, state, update, reset, candidate, after))
            state = after
        return kept

    def read(self, codes: np.ndarray, side: str, states: np.ndarray) -> None:
        """Write the state after every position to ``states``: the same sums as ``steps``,
        in memory that is used again and again, which is what makes whole corpora fast."""
        halves = np.repeat(np.array([0.5, 1], np.float32), [2 * HIDDEN, HIDDEN])[:, None]
        inputs, recurrent = self.weights[f"{side}_bytes"].T * halves, self.weights[f"{side}_state"] * halves
        for_gates, for_candidate = recurrent[: 2 * HIDDEN], recurrent[2 * HIDDEN :]
        width = codes.shape[1]
        given, sums = np.empty((3 * HIDDEN, width), np.float32), np.empty((2 * HIDDEN, width), np.float32)
        update, reset, candidate = given[:HIDDEN], given[HIDDEN : 2 * HIDDEN], given[2 * HIDDEN :]
        gates, state = given[: 2 * HIDDEN], np.zeros((HIDDEN, width), np.float32)
        for t in range(len(codes)) if side == "forward" else reversed(range(len(codes))):
            inputs.take(codes[t], axis=1, out=given, mode="clip")
            gates += np.matmul(for_gates, state, out=sums)
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset *= state
            candidate += np.matmul(for_candidate, reset, out=sums[:HIDDEN])
            np.tanh(candidate, out=candidate)
            candidate -= state
            candidate *= update
            state = np.add(state, candidate, out=states[t])

    def label(self, states: np.ndarray) -> np.ndarray:
        """Each position's probability for each language."""
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores -= scores.max(axis=-2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-2, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all real positions and its slopes, through time."""
        kept = {side: self.steps(codes, side) for side in ("forward", "backward")}
        states = np.stack([np.concatenate([a[-1], b[-1]]) for a, b in zip(kept["forward"], reversed(kept["backward"]), strict=True)])
        labels = self.label(states)
        real = (codes != 0).astype(np.float32)
        count = max(real.sum(), 1)
        chosen = np.take_along_axis(labels, truth[None, None, :], axis=1)[:, 0]
        loss = float(-(np.log(chosen + 1e-9) * real).sum() / count)
        slope = labels.copy()
        np.put_along_axis(slope, truth[None, None, :], chosen[:, None] - 1, axis=1)
        slope *= real[:, None] / count
        found = {"out": np.einsum("tlw,thw->lh", slope, states, optimize=True), "bias": slope.sum(axis=(0, 2))[:, None]}
        into = np.einsum("lh,tlw->thw", self.weights["out"], slope, optimize=True)
        for i, side in enumerate(kept):
            recurrent = self.weights[f"{side}_state"]
            by_byte, by_state = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
            later = np.zeros((HIDDEN, codes.shape[1]), np.float32)
            for t, before, update, reset, candidate, _ in reversed(kept[side]):
                later = later + into[t, i * HIDDEN : (i + 1) * HIDDEN]
                to_candidate = later * update * (1 - candidate**2)
                to_update = later * (candidate - before) * update * (1 - update)
                through = recurrent[2 * HIDDEN :].T @ to_candidate
                to_reset = through * before * reset * (1 - reset)
                gates = np.concatenate([to_update, to_reset])
                np.add.at(by_byte, codes[t], np.concatenate([gates, to_candidate]).T)
                by_state[: 2 * HIDDEN] += gates @ before.T
                by_state[2 * HIDDEN :] += to_candidate @ (reset * before).T
                later = later * (1 - update) + through * reset + recurrent[: 2 * HIDDEN].T @ gates
            found |= {f"{side}_bytes": by_byte, f"{side}_state": by_state}
        return loss, found

    def train(self, texts: list[bytes], truth: np.ndarray, steps: int = 400, size: int = 256, rate: float = 0.02, seed: int = 1) -> float:
        """Fit by Adam on random windows of the texts; returns the last steps' mean loss."""
        codes, owner, _ = windows(texts)
        truth, rng, losses = truth[owner], np.random.default_rng(seed), []
        groups = [np.flatnonzero(truth == k) for k in np.unique(truth)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            picked = np.concatenate([rng.choice(g, size // len(groups) + 1) for g in groups])
            loss, slopes = self.gradients(codes[:, picked], truth[picked])
            losses.append(loss)
            pace = rate * (1 - step / (steps + 1))
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def predict(self, texts: list[bytes], width: int = 1024) -> np.ndarray:
        """Each text's probability for each language, pooled over all positions."""
        codes, owner, filled = windows(texts)
        codes, totals = codes.astype(np.intp), np.zeros((len(self.languages), len(texts)))
        for a in range(0, len(owner), width):
            part, real = codes[:, a : a + width], np.arange(WINDOW)[:, None] < filled[a : a + width]
            states = np.empty((WINDOW, 2 * HIDDEN, part.shape[1]), np.float32)
            self.read(part, "forward", states[:, :HIDDEN])
            self.read(part, "backward", states[:, HIDDEN:])
            shares = np.einsum("tlw,tw->lw", self.label(states), real.astype(np.float32))
            for k, share in enumerate(shares):
                totals[k] += np.bincount(owner[a : a + width], share, len(texts))
        return (totals / np.maximum(totals.sum(axis=0), 1e-9)).T


def held_out(key: Column) -> Column:
    """Whether a row is kept out of training: a fifth of all keys."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def train_network(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", documents: int = TRAINING_DOCUMENTS) -> Network:
    """Fit a network to the labelled documents that aren't held out.

    At most ``documents`` of each language are read, chosen by a hash, and of each long text
    ``TRAINING_WINDOWS`` windows spread evenly over it. So every labelled language is known,
    however rare, and the sample grows only with their number. Without any labelled text the
    network knows no language and predicts ``und``.
    """
    labelled = docs.where(~held_out(F.col(key)) & F.col(key).isNotNull() & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("pick"))
    counts = labelled.select("lang", "pick").distinct().groupBy("lang").count()
    # About twice as many as wanted, so that chance leaves enough of each language.
    shares = F.broadcast(counts.select("lang", (2 * documents / F.col("count")).alias("share")))
    drawn = labelled.join(shares, "lang").where(F.pmod("pick", F.lit(1 << 30)) / (1 << 30) < F.col("share"))
    spread = F.transform(F.sequence(F.lit(0), F.lit(TRAINING_WINDOWS - 1)), lambda k: F.substr("text", (k * (F.length("text") - WINDOW) / (TRAINING_WINDOWS - 1)).cast("int") + 1, F.lit(WINDOW)))
    pieces = F.when(F.length("text") > WINDOW * TRAINING_WINDOWS, spread).otherwise(F.array("text"))
    found = drawn.select("lang", "pick", pieces.alias("pieces")).dropDuplicates(["lang", "pick"]).collect()  # bounded for each language
    taken, rows = Counter(), []
    for r in sorted(found, key=lambda r: (r["lang"], r["pick"])):
        taken[r["lang"]] += 1
        if taken[r["lang"]] <= documents:
            rows += [(r["lang"], piece.encode()) for piece in r["pieces"]]
    languages = sorted(taken)
    network = Network(languages)
    if rows:
        network.train([piece for _, piece in rows], np.array([languages.index(name) for name, _ in rows]))
    return network


def identify(docs: DataFrame, network: Network, text: str = "text", predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each document's most likely language and its probability, from the whole text.

    Null texts and texts without a letter get ``und`` and score 0. All columns of ``docs``
    are kept; columns named like the two new ones are replaced.
    """
    ship_code(docs.sparkSession)
    kept = [f for f in docs.schema if f.name not in (predicted, score)]

    def label(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, text, 500_000):
            texts = [t if t and LETTER.search(t) else "" for t in run.column(text).to_pylist()]
            shares = network.predict([t.encode() for t in texts]) if network.languages else np.zeros((len(texts), 1))
            best = shares.argmax(axis=1)
            known = [bool(t) and bool(network.languages) for t in texts]
            names = pa.array([network.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)])
            scores = pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0))
            yield pa.RecordBatch.from_arrays([*[run.column(f.name) for f in kept], names, scores], [*[f.name for f in kept], predicted, score])

    return docs.mapInArrow(label, T.StructType([*kept, T.StructField(predicted, T.StringType()), T.StructField(score, T.DoubleType())]))
