"""Near-duplicates by SimHash, found with a hierarchical index in Gray order.

Fingerprints that differ in at most k of 64 bits agree in all but k of any k + 4 equal
blocks of bits.  The index's upper nodes are those shared bit patterns: one
mask for each choice of four blocks.  Below a node, fingerprints are sorted by Gray rank, which brings
similar ones together, and neighbours are grouped again and again by the bits they have
in common.  Two groups whose common bits already differ too much are skipped whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import beside_other_columns, documents, short_batches, staged, stored_row
from railstar.operators.network import connected_components

HASH_SEED = 42
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_FAN_OUT = 16


def simhash(text: str | None, shingle: int = 3, block: int = 1 << 16) -> int:
    """The text's fingerprint as an unsigned number.

    Words are lower-cased (A to Z only) and joined by one space; every run of
    ``shingle`` words votes on each bit, repeats included.  Fewer words are one
    shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, block):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + block], ends[i:i + block])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in the Gray sequence, as a signed number."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def node_masks(max_bits: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` agree under one of them."""
    blocks = max_bits + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block_bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block_bits, 4)]


def close_pairs(prints: np.ndarray, max_bits: int, at_once: int = 1 << 16
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct fingerprints, in Gray order, within ``max_bits``.

    Each level groups neighbours of the level below: a value, and the mask of the bits
    that all members share.  The search goes down from the top with pairs of groups and
    drops a pair once the differences in shared bits exceed ``max_bits``.
    """
    levels = [(prints, np.full(len(prints), _ALL))]
    while len(levels[-1][0]) > 1:
        values, masks = levels[-1]
        first = np.arange(0, len(values), _FAN_OUT)
        varies = np.bitwise_or.reduceat(
            values ^ np.repeat(values[first], np.diff([*first, len(values)])), first)
        levels.append((values[first], np.bitwise_and.reduceat(masks, first) & ~varies))
    to_do = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    children = np.arange(_FAN_OUT)
    while to_do:
        level, a, b = to_do.pop()
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        if len(a) * _FAN_OUT ** 2 > at_once and len(a) > 1:
            half = len(a) // 2
            to_do += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        values, masks = levels[level - 1]
        low = np.repeat(a[:, None] * _FAN_OUT + children, _FAN_OUT, 1).ravel()
        high = np.tile(b[:, None] * _FAN_OUT + children, (1, _FAN_OUT)).ravel()
        real = (low <= high) & (high < len(values))
        low, high = low[real], high[real]
        differ = np.bitwise_count((values[low] ^ values[high]) & masks[low] & masks[high])
        near = differ <= max_bits
        if near.any():
            to_do.append((level - 1, low[near], high[near]))


def _links_in_nodes(max_bits: int
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each node; rows come sorted by node, then by Gray rank."""

    def links(node: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in close_pairs(node, max_bits):
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[a].view(np.int64)), pa.array(node[b].view(np.int64))],
                    names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            masks, patterns, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)
            new = np.flatnonzero((masks[1:] != masks[:-1]) | (patterns[1:] != patterns[:-1])) + 1
            starts = np.concatenate([[0], new])
            ends = np.concatenate([new, [len(prints)]])
            if held and key != (masks[0], patterns[0]):
                yield from links(np.concatenate(held))
                held = []
            if len(starts) > 1:
                if held:
                    yield from links(np.concatenate([*held, prints[:ends[0]]]))
                    held, starts, ends = [], starts[1:], ends[1:]
                several = np.flatnonzero(ends[:-1] - starts[:-1] > 1)
                for i in several:
                    yield from links(prints[starts[i]:ends[i]])
            held.append(prints[starts[-1]:])
            key = (masks[-1], patterns[-1])
        if held:
            yield from links(np.concatenate(held))

    return search


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): all pairs of distinct ``fingerprint`` values within ``max_bits``."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long")
                      for m in node_masks(max_bits)])
    nodes = (prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("pattern"),
                     "fingerprint")
             .repartition("mask", "pattern")
             .sortWithinPartitions("mask", "pattern", gray_rank(F.col("fingerprint"))))
    return nodes.mapInArrow(_links_in_nodes(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    ``docs`` needs ``text`` and the column ``key``; further columns are ignored.  Fingerprints
    with at most ``max_bits`` differing bits are linked, and ``component_id`` is the smallest
    ``key`` that links lead to.  Null and empty texts have fingerprint 0 and link
    like any other.  Repeated rows stay; a null key is never a component's id unless
    the component has no other.  An empty table gives no rows.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    with short_batches(docs.sparkSession):
        marked = staged(docs.select(key, fingerprints("text").alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    links = staged(near_links(prints, max_bits), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    parts = connected_components(ends, links).withColumnRenamed("v", "fingerprint")
    grouped = prints.join(parts, "fingerprint", "left").withColumn(
        "part", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("part").agg(F.min("first").alias("component_id"))
    groups = staged(grouped.join(least, "part").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays; null ids come last, and of rows that share the
    id the first stored one stays.  ``docs`` must come from stored files, as rows are told
    apart by their place there.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", stored_row().alias("row"))
    found = near_duplicates(docs.select(rank.alias("rank"), "text"), shingle, max_bits, "rank")
    kept = (found.where(F.col("rank.row") == F.col("component_id.row"))
            .select(F.col("rank.row").alias("row")))
    return beside_other_columns(docs, [], lambda rows: rows.withColumn("row", stored_row())
                                .join(kept, "row", "left_semi"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
