"""Token alignment against a merge of both token lists; all texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from railstar.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "\n", "a", "  two  spaces ", "tab\t end\n \n next", "it's 12,345.67 €uro naïve",
         "<|endoftext|> and <s> </s> <0x41>", "a ▁ sign that is lost", "日本語の文 emoji 👩‍👩‍👧", "x y  z",
         "repeated words " * 50, "repeated words " * 50, "unbroken" * 3000, "null\x00sign"]


@pytest.fixture(scope="module")
def tokenizers():
    return ta.ByteTokenizer(PATHS[0]), ta.PieceTokenizer(PATHS[1])


def _brute_force(texts, first, second):
    """Links and groups of whole texts, without cutting them into words."""
    links, rows = [], []
    for text in texts:
        whole = " " + (text or "")
        a, b = first.encode(whole), second.encode(whole)
        if not text or not second.covers(b, whole.encode()):
            links.append([])
            rows.append((0, 0, 0, 0, ""))
            continue
        ends = [np.cumsum(t.lengths[i]).tolist() for t, i in ((first, a), (second, b))]
        found, groups, i, j, start = [], [], 0, 0, (0, 0)
        while i < len(a):
            found.append((int(a[i]), int(b[j])))
            one, other = ends[0][i], ends[1][j]
            i, j = i + (one <= other), j + (other <= one)
            if one == other:
                groups.append("|".join(",".join(map(str, ids[s:e].tolist()))
                                       for ids, s, e in ((a, start[0], i), (b, start[1], j))))
                start = i, j
        links.append(found)
        rows.append((len(a), len(b), len(groups), len(found), ";".join(groups)))
    counts = Counter(link for found in links for link in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row, sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found))
            for row, found in zip(rows, links)], counts


def test_alignment_equals_brute_force(spark, tokenizers, monkeypatch):
    docs = spark.createDataFrame([(i or None, text, "x") for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, groups string")
    found, pairs = ta.align_tokenizers(docs, *PATHS)
    got = {r.doc_id or 0: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
           for r in found.collect()}
    want, counts = _brute_force(TEXTS, *tokenizers)
    assert got == dict(enumerate(want))
    assert {(r.a, r.b): r.total for r in pairs.collect()} == counts


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    found, pairs = ta.align_tokenizers(empty, *PATHS)
    assert found.isEmpty() and pairs.isEmpty()


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(5)
    a, b = rng.random((7, 9)) < 0.3, rng.random((9, 6)) < 0.3

    def rows(m):
        return ta.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1])

    want = np.nonzero(a.astype(int) @ b.astype(int))
    assert [x.tolist() for x in ta.product_entries(rows(a), rows(b))] == [x.tolist() for x in want]
    assert rows(a).transposed().columns.tolist() == np.nonzero(a.T)[1].tolist()
