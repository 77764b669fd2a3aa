"""Pre-tokens, BPE and token files against the tokenizer libraries and exact round trips."""

import hashlib
import zlib

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import bpe
from lakeferry.llm.pretokens import Pieces
from lakeferry.llm.token_files import default_tokenizer, pack_blocks, read_token_files, unpack_blocks, write_token_files
from lakeferry.session import scratch_path

# Made-up texts with what usually goes wrong: nothing, white space, contractions, marks
# outside the basic plane, a special token's spelling, no space at all, and a repeated row.
TEXTS = [None, "", " ", "a", "don't  we'll\n\n 'tis", "naïve 東京 😀 x²", "<|endoftext|>", "z" * 5000, "one two one two", "one two one two"]


@settings(deadline=None)
@given(st.lists(st.text(alphabet=" \n\t'stremvld9é½!漢\u00a0😀", max_size=15), max_size=5))
def test_pieces_follow_the_split_pattern(texts):
    pieces = Pieces(texts)
    words = pieces.words(np.arange(len(pieces.starts)))
    assert [words[a:b] for a, b in zip(pieces.bounds[:-1], pieces.bounds[1:], strict=True)] == [regex.findall(bpe.SPLIT, t) for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_round_trip_equals_the_library(docs):
    ranks = bpe.read_ranks(bpe.default_ranks())
    library = bpe._encoding(ranks)
    want = []
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        want.append((None if i == 3 else i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, bpe.round_trip(docs, ranks).collect()), key=str) == sorted(want, key=str)
    assert bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_decode_keeps_nulls_and_refuses_unknown_ids(spark):
    ranks = bpe.read_ranks(bpe.default_ranks())
    ids = spark.createDataFrame([(None,), ([],), ([100, 5],)], "ids array<int>")
    assert [r["decoded"] for r in bpe.decode(ids, ranks).collect()] == [None, b"", bpe._encoding(ranks).decode_bytes([100, 5])]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_blocks_give_back_their_ids(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    ids[::97] = 2**32 - 1
    blocks, starts = pack_blocks(ids)
    assert (unpack_blocks(blocks, starts, n) == ids).all()


def test_token_files_hold_all_ids_in_key_order(spark, docs):
    path = scratch_path(spark, "test-token-files")
    with open(default_tokenizer(), encoding="utf-8") as file:
        write_token_files(docs, file.read(), path)
    library, start, want = bpe._encoding(bpe.read_ranks(bpe.default_ranks())), 0, []
    for i in [3, 0, 1, 2, *range(4, len(TEXTS))]:
        ids = [*library.encode_ordinary(TEXTS[i] or ""), 0]
        want.append((None if i == 3 else i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == want
