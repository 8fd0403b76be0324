"""Align the tokens that two tokenizers make of the same text.

A token covers bytes.  The tokens of one tokenizer and the bytes they cover form an incidence
matrix, A for the first tokenizer and B for the second.  In the product of A and the transpose
of B, an entry is the number of bytes that two tokens share, so its non-zero entries are the
links between tokens.  Bytes at which tokens of both end cut the text into groups, and the
product of the incidences of tokens and groups has the tokens that share one.

Both tokenizers start a new token at a space that follows a sign, so a text is cut there into
words, and each block of documents aligns every distinct word once.  How often a pair of ids is
linked is counted over the whole corpus in Spark.  A block then gets back the counts of its own
pairs only, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import documents, short_batches, staged

# Characters of text that a block of documents has, about; a longer document is its own block.
BLOCK_CHARACTERS = 1 << 23
# Words that are handed to a tokenizer at once.
_WORDS_AT_ONCE = 2000
# A pair of ids is one number, with the second tokenizer's id in the low bits.
_ID_BITS = 32

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]
_BLOCK_SCHEMA = ("block long, doc_ids array<long>, lengths binary, words binary, counts binary, "
                 "groups binary, link_starts binary, links binary, pairs array<long>, "
                 "pair_counts array<long>")
_RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
                  "n_best long, count_sum long, groups string")


# ---------------------------------------------------------------- sparse matrices

@dataclass
class Rows:
    """A sparse matrix by rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, rows[order], len(self.starts) - 1)


def product_entries(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the non-zero entries of ``a`` times ``b``, in order.

    Gustavson's method: a row of the product is the sum of the rows of ``b`` that the row of
    ``a`` names.  All rows are gathered at once, and equal entries are merged.
    """
    row = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    size = np.diff(b.starts)[a.columns]
    first = np.repeat(b.starts[a.columns] - np.cumsum(size) + size, size)
    column = b.columns[first + np.arange(len(first))]
    entries = np.unique(np.repeat(row, size) * b.width + column)
    return entries // max(1, b.width), entries % max(1, b.width)


def incidence(ends: np.ndarray) -> Rows:
    """Tokens and the bytes they cover, from the byte at which each token ends."""
    n = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(n), n)


# ---------------------------------------------------------------- tokenizers

class ByteTokenizer:
    """A byte-level BPE (``tokenizers``), whose entries write each byte as one character."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # One character stands for one byte, so an entry's length is that of its bytes.
        self.lengths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for piece, i in self._tokenizer.get_vocab().items():
            self.lengths[i] = len(piece)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        """Bytes stand for themselves, so the tokens' bytes are always those of the text."""
        return int(self.lengths[ids].sum()) == len(text)


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self._bytes = [self._bytes_of(i) for i in range(self._model.get_piece_size())]
        self.lengths = np.array([len(b) for b in self._bytes], np.int64)

    def _bytes_of(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return (bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text[1:], num_threads=1), np.int64)

    def covers(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())) == text


@lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_path), PieceTokenizer(piece_path)


# ---------------------------------------------------------------- words

_SPACE_BEFORE_SPACE = re.compile(r"\s ")


def words_of(text: str) -> list[str]:
    """Cut a space and the text before each space that follows a sign.

    Between two white-space characters either tokenizer may have a token that covers both.
    """
    text = " " + text
    if not _SPACE_BEFORE_SPACE.search(text) and text[-1:] != " ":
        return [" " + word for word in text[1:].split(" ")]
    words = []
    for part in text[1:].split(" "):
        if words and (words[-1][-1].isspace()):
            words[-1] += " " + part
        else:
            words.append(" " + part)
    return words


@dataclass
class AlignedWords:
    """Tokens, groups and links of a list of words, joined in order."""

    counts: np.ndarray      # a row for each word: _COUNTS, and 1 where its bytes are kept
    groups: list[str]       # a,b|c;d|e for tokens a, b of the first tokenizer and so on
    link_words: np.ndarray  # the word of each link
    links: np.ndarray       # its pair of ids


def align_words(words: list[str], a: ByteTokenizer, b: PieceTokenizer) -> AlignedWords:
    """Align the tokens of each word; a word whose bytes a tokenizer changes has none."""
    text = "".join(words)
    ids = [t.encode(text) for t in (a, b)]
    raw = text.encode()
    if not all(t.covers(i, raw) for t, i in zip((a, b), ids)):
        if len(words) == 1:
            return AlignedWords(np.zeros((1, len(_COUNTS) + 1), np.int64), [""],
                                np.empty(0, np.int64), np.empty(0, np.int64))
        half = len(words) // 2
        return joined([align_words(words[:half], a, b), align_words(words[half:], a, b)])
    ends = [np.cumsum(t.lengths[i]) for t, i in zip((a, b), ids)]
    word_ends = np.cumsum([len(w.encode()) for w in words])
    cuts = np.intersect1d(*ends, assume_unique=True)

    left, right = product_entries(incidence(ends[0]), incidence(ends[1]).transposed())
    groups = [np.searchsorted(cuts, e) for e in ends]
    in_group = [np.bincount(g, minlength=len(cuts)) for g in groups]
    # Tokens that share a group: each row of the product of the two incidences sums to the
    # size of the group on the other side.
    shared = in_group[1][groups[0]]

    word_of = [np.searchsorted(word_ends, e) for e in ends]
    link_words = word_of[0][left]
    n = len(words)
    counts = np.stack([
        np.bincount(word_of[0], minlength=n), np.bincount(word_of[1], minlength=n),
        np.bincount(np.searchsorted(word_ends, cuts), minlength=n),
        np.bincount(link_words, minlength=n),
        np.bincount(word_of[0], shared, n).astype(np.int64), np.ones(n, np.int64)], axis=1)
    names = [list(map(str, i.tolist())) for i in ids]
    at = [np.concatenate([[0], np.cumsum(g)]).tolist() for g in in_group]
    group_names = [f"{','.join(names[0][p:q])}|{','.join(names[1][r:s])}" for p, q, r, s in zip(
        at[0], at[0][1:], at[1], at[1][1:])]
    upto = np.concatenate([[0], np.cumsum(counts[:, 2])]).tolist()
    return AlignedWords(counts, [";".join(group_names[p:q]) for p, q in zip(upto, upto[1:])],
                        link_words, (ids[0][left] << _ID_BITS) | ids[1][right])


def joined(parts: list[AlignedWords]) -> AlignedWords:
    first = np.cumsum([0, *(len(p.counts) for p in parts)])
    return AlignedWords(np.concatenate([p.counts for p in parts]),
                        [g for p in parts for g in p.groups],
                        np.concatenate([p.link_words + n for p, n in zip(parts, first)]),
                        np.concatenate([p.links for p in parts]))


# ---------------------------------------------------------------- blocks of documents

def _packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(bytes(values) if isinstance(values, bytes) else values.tobytes(), 1)


def _unpacked(value: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value), kind)


def _align_block(number: int, doc_ids: list[int | None], lengths: list[int], words: list[int],
                 seen: dict[str, int], a: ByteTokenizer, b: PieceTokenizer) -> pa.RecordBatch:
    # A word that ends in white space closes its text, so nothing may be joined behind it.
    parts, part = [], []
    for word in seen:
        part.append(word)
        if len(part) == _WORDS_AT_ONCE or word[-1].isspace():
            parts.append(align_words(part, a, b))
            part = []
    if part:
        parts.append(align_words(part, a, b))
    found = joined(parts)
    order = np.argsort(found.link_words, kind="stable")
    pairs, links = np.unique(found.links[order], return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(found.counts[:, 3])])
    # Links count as often as their word occurs, but not in texts that have no tokens.
    places = np.array(words, np.uint32)
    sizes = np.array(lengths, np.int64)
    kept = np.minimum.reduceat(found.counts[places, -1], np.cumsum(sizes) - sizes)
    times = np.bincount(places, np.repeat(kept, sizes), len(seen))
    pair_counts = np.bincount(links, np.repeat(times, np.diff(starts)), len(pairs)).astype(np.int64)
    row = {"block": [number], "doc_ids": [doc_ids], "lengths": [_packed(sizes)],
           "words": [_packed(places)], "counts": [_packed(found.counts)],
           "groups": [_packed("\n".join(found.groups).encode())], "link_starts": [_packed(starts)],
           "links": [_packed(links.astype(np.uint32))], "pairs": [pairs], "pair_counts": [pair_counts]}
    types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 6, *[pa.list_(pa.int64())] * 2]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))


def _align_documents(byte_path: str, piece_path: str
                     ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_path, piece_path)
        number = TaskContext.get().partitionId() << 32
        doc_ids, lengths, words, seen, size = [], [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                cut = words_of(text)
                doc_ids.append(doc_id)
                lengths.append(len(cut))
                words.extend([seen.setdefault(word, len(seen)) for word in cut])
                size += len(text)
                if size >= BLOCK_CHARACTERS:
                    yield _align_block(number, doc_ids, lengths, words, seen, a, b)
                    number += 1
                    doc_ids, lengths, words, seen, size = [], [], [], {}, 0
        if doc_ids:
            yield _align_block(number, doc_ids, lengths, words, seen, a, b)

    return align


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_RESULT_SCHEMA`` for the documents of each block."""
    for batch in batches:
        for block in batch.to_pylist():
            counts = _unpacked(block["counts"]).reshape(-1, len(_COUNTS) + 1)
            starts, links = _unpacked(block["link_starts"]), _unpacked(block["links"], np.uint32)
            groups = zstandard.decompress(block["groups"]).decode().split("\n")
            totals = np.array(block["totals"] or [], np.int64)[links]
            best = np.array(block["best"] or [], np.int64)[links]
            # Sums over each word's links, then over each document's words.
            upto = np.stack([np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for v in (best, totals)])
            by_word = np.concatenate([counts, (upto[:, starts[1:]] - upto[:, starts[:-1]]).T], axis=1)
            words, first = _unpacked(block["words"], np.uint32), 0
            out = []
            for doc_id, n in zip(block["doc_ids"], _unpacked(block["lengths"]).tolist()):
                own = words[first:first + n]
                first += n
                values = by_word[own]
                if values[:, len(_COUNTS)].all():
                    sums = values.sum(0).tolist()
                    out.append((doc_id, *sums[:len(_COUNTS)], *sums[-2:],
                                ";".join(map(groups.__getitem__, own.tolist()))))
                else:
                    out.append((doc_id, *[0] * (len(_COUNTS) + 2), ""))
                if len(out) == 500:
                    yield _result(out)
                    out = []
            if out:
                yield _result(out)


def _result(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _RESULT_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.string() if name == "groups" else pa.int64())
         for name, column in zip(names, zip(*rows))], names=names)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE and a ``sentencepiece`` model in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  The first tokenizer
    reads a space and the text, the second the text, before which it puts a space itself.
    Strings of special tokens are plain text.  Returns two tables.

    Documents, one row each: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens that share a byte), ``n_shared`` (pairs that share a group), ``n_best``
    (links whose pair is the most frequent one of the second tokenizer's id, ties included),
    ``count_sum`` (the corpus-wide counts of all links, summed) and ``groups``, as in
    ``1,2|3;4|5,6``: the ids of each group, first tokenizer first.

    Pairs: ``a``, ``b`` and ``total``, how many links of the corpus hold two ids.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no
    tokens.  Repeated rows count and are returned as often as they occur.  An empty table
    gives no rows.
    """
    empty = F.coalesce(F.length("text"), F.lit(0)) == 0
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    with short_batches(docs.sparkSession):
        blocks = staged(docs.where(~empty).select(doc_id, "text").mapInArrow(
            _align_documents(byte_path, piece_path), _BLOCK_SCHEMA), "aligned")
    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "pair_counts")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.pair_counts").alias("n"))
    totals = staged(pairs.groupBy("pair").agg(F.sum("n").alias("total")).where("total > 0"), "pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1)).alias("b")
    highest = totals.groupBy(second).agg(F.max("total").alias("highest"))
    judged = totals.withColumn("b", second).join(highest, "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    # A block's pairs are sorted, so their totals stand in the order of its links' numbers.
    known = (pairs.join(judged, "pair", "left").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pair", F.coalesce("total", F.lit(0)).alias("total"),
                                             F.coalesce("best", F.lit(0)).alias("best")))).alias("k")))
    texts = blocks.drop("pairs", "pair_counts").join(known, "block", "left")
    found = texts.withColumn("totals", F.col("k.total")).withColumn("best", F.col("k.best"))
    none = docs.where(empty).select(doc_id, *[
        F.lit(0).cast("long").alias(c) for c in [*_COUNTS, "n_best", "count_sum"]], F.lit("").alias("groups"))
    rows = found.drop("k").mapInArrow(_count_links, _RESULT_SCHEMA).unionByName(none)
    return rows, totals.select(F.shiftright("pair", _ID_BITS).alias("a"), second, "total")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows, _ = align_tokenizers(documents(spark, folder), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       digest.alias("groups_sha256"), "n_shared")
