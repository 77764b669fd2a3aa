"""Vectorised pre-tokenisation for byte-level BPE.

Cuts many texts at once into the pieces the usual split pattern gives::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The pattern only ever cuts where the character class changes, except around white space
and contractions, so the cuts follow from a few array operations over the code points.
Pieces are then identified by a 64-bit hash, so that equal pieces are found by sorting
numbers instead of building a string for every piece.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import regex

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            classes[[ord(c) for c in run[0]]] = kind
    return classes


#: The odd base of the rolling hash.
BASE = 0x9E3779B97F4A7C15


@functools.cache
def _point_values() -> np.ndarray:
    """A random 64-bit value per code point."""
    return np.random.default_rng(20240229).integers(1, 2**63, 0x110000, np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash's base and of its inverse; one table that grows as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            length = 1 << (size - 1).bit_length()
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(length, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:size], cls.down[:size]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash's base to the power of 0, 1, ... and the inverses of these."""
    return _Powers.to(size)


#: Longer pieces are hashed by ``strong_hash``: a rolling hash of 64 bits gives some long pieces of
#: two alternating characters equal values, whatever its base.
LONG = 256


def strong_hash(values: np.ndarray) -> np.uint64:
    """A hash without known collisions, for pieces too rare to need a fast one."""
    return np.frombuffer(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), np.uint64)[0]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def split_points(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start offsets of all pieces of texts laid end to end.

    ``text_starts`` holds the offset of each text in ``points``; empty texts repeat the
    next text's offset. No piece crosses from one text into the next.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    starts = first.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    # The last white-space character before other text stands alone, or leads the next
    # piece if it is a plain space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n])
    starts[last] = True
    starts[last[points[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == 0x27) & starts[:n])
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            at = at[(points[at + k] == ord(letter)) & ~first[at + k]]
        starts[at + 1] = False
        starts[at + 1 + len(ending)] = True
    return np.flatnonzero(starts[:n])


def piece_hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece's characters."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(points))
    sums = np.add.reduceat(_point_values()[points] * up, starts) * down[starts]
    lengths = np.diff(starts, append=len(points))
    for k in np.flatnonzero(lengths > LONG).tolist():
        sums[k] = strong_hash(points[starts[k] : starts[k] + lengths[k]])
    mixed = sums + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def lay_out(texts: list[str | None]) -> tuple[str, np.ndarray, np.ndarray]:
    """Texts end to end, their code points, and the offset of each text plus the end."""
    joined = "".join(t or "" for t in texts)
    offsets = np.concatenate([[0], np.cumsum([len(t or "") for t in texts])]).astype(np.int64)
    return joined, code_points(joined), offsets


class Pieces:
    """All pieces of a list of texts: where each starts, and which are equal.

    ``distinct`` holds the hash of each distinct piece in order of appearance, ``example``
    its first place, ``which`` for every piece its number among the distinct ones, and
    ``bounds`` the first piece of each text, plus the number of pieces.
    """

    def __init__(self, texts: list[str | None]):
        self.joined, points, offsets = lay_out(texts)
        self.starts = split_points(points, offsets[:-1])
        self.which, self.distinct = pd.factorize(piece_hashes(points, self.starts))
        places = np.arange(len(self.starts))
        self.example = np.zeros(len(self.distinct), np.int64)
        self.example[self.which[::-1]] = places[::-1]
        self.bounds = np.searchsorted(self.starts, offsets)

    def words(self, places: np.ndarray) -> list[str]:
        ends = np.append(self.starts, len(self.joined))
        return [self.joined[a:b] for a, b in zip(self.starts[places].tolist(), ends[places + 1].tolist(), strict=True)]


class Numbering:
    """Numbers distinct pieces over many lists of texts, in order of appearance."""

    def __init__(self):
        self.known = np.zeros(0, np.uint64)

    def add(self, pieces: Pieces) -> tuple[np.ndarray, list[str]]:
        """The number of every piece, and the pieces that got new numbers."""
        before = len(self.known)
        numbers, self.known = pd.factorize(np.concatenate([self.known, pieces.distinct]))
        numbers = numbers[before:]
        return numbers.astype(np.uint32)[pieces.which], pieces.words(pieces.example[numbers >= before])


def batches(frames, column: str, limit: int = 1_000_000):
    """Cut Arrow batches into runs of rows with about ``limit`` characters at most each;
    a longer text gets a run of its own."""
    for frame in frames:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(frame.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < frame.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield frame.slice(at, end - at)
            at = end
