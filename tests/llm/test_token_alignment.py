"""Links between two tokenizers' tokens against a version that looks at every pair of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lakeferry.llm import token_alignment as alignment

DOCS = "doc_id long, text string, n_a string"
TEXTS = [
    "The quick brown fox isn't here.", "The quick brown fox isn't here.", None, "", " ", "   indented\n\n\tlines  ", "naïve café, 漢字 and 😀😀!",
    "▁ is no space", "<|endoftext|> is plain text", "a" * 3000, "0123456789 " * 50, "don't DON'T", "ﬁne ligature", "\x00\x7f odd",
]


def test_product_equals_dense_matrices():
    draw = np.random.default_rng(1)
    for shape in ((5, 7, 4), (1, 1, 1), (30, 2, 30), (0, 3, 2)):
        a, b = (draw.integers(0, 4, size) * draw.integers(0, 2, size) for size in (shape[:2], shape[1:]))
        sparse = [alignment.compressed(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (a, b)]
        found = alignment.product(*sparse)
        dense = np.zeros((shape[0], shape[2]), np.int64)
        dense[np.repeat(np.arange(shape[0]), np.diff(found.starts)), found.columns] = found.values
        assert (dense == a @ b).all()


def test_product_in_several_parts(monkeypatch):
    a = alignment.compressed(np.arange(9) // 3, np.arange(9) % 3, np.arange(9), 3)
    whole = alignment.product(a, a)
    monkeypatch.setattr(alignment, "TERMS", 4)
    assert all((x == y).all() for x, y in zip(whole, alignment.product(a, a), strict=True))


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = {first.id_to_token(first.token_to_id(c)): b for c, b in alignment._byte_characters().items()}
    bytes_a = lambda i: bytes(characters[c] for c in first.id_to_token(i))
    bytes_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, links, count = [], [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or not b"".join(map(bytes_a, a)) == b"".join(map(bytes_b, b)) == f" {text}".encode():
            a, b = [], []
        end_a, end_b = (np.cumsum([len(f(i)) for i in ids]).tolist() for f, ids in ((bytes_a, a), (bytes_b, b)))
        groups = [([i for i, e in zip(a, end_a, strict=True) if low < e <= high], [i for i, e in zip(b, end_b, strict=True) if low < e <= high])
                  for low, high in zip([0, *sorted(set(end_a) & set(end_b))], sorted(set(end_a) & set(end_b)), strict=False)]
        own = [(x, y) for g in groups for x in g[0] for y in g[1]]
        over = sum(max(x - len(bytes_a(i)), y - len(bytes_b(j))) < min(x, y) for i, x in zip(a, end_a, strict=True) for j, y in zip(b, end_b, strict=True))
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append([len(a), len(b), len(groups), len(own), over, hashlib.sha256(written.encode()).hexdigest() if a else ""])
        links.append(own)
        count.update(set(own))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [(*r[:4], sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own), r[5], r[4]) for r, own in zip(rows, links, strict=True)]


def test_links_equal_all_pairs_compared(spark):
    docs = spark.createDataFrame([(k // 2 if k else None, t, "other") for k, t in enumerate(TEXTS)], DOCS)
    found = alignment.align_tokenizers(docs, *alignment.default_tokenizers()).collect()
    expected = [(k // 2 if k else None, *row) for k, row in enumerate(plain_alignment(TEXTS))]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_an_empty_table_gives_no_rows(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], DOCS), *alignment.default_tokenizers()).count() == 0
