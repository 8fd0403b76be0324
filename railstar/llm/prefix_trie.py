"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin alike share nodes: a node is a distinct sequence of first turns.
Sums over subtrees come from an Euler tour.  Every node has an arc that enters it and one
that leaves it, and the arcs form one list along which the tour goes down and up the tree.
The list is ranked in rounds that take out arcs which aren't next to each other and later
put them back behind their neighbour.  Sums along the positions then hold a node's subtree
between its two arcs, however deep or wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.llm.corpus import staged
from railstar.operators.keys import assign_surrogate_keys

# Rows in a row that one task sums up; also how many arcs are ranked by walking along them.
CHUNK = 10_000
_LANES = [f"lane_{i}" for i in range(4)]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, n_turns, role, text): the turns of each conversation, numbered from 1.

    Ordered by ``turn`` (null first), then role and text; a null role or text is empty.  Repeated
    turns stay.  Rows without a ``conv_id`` are left out.  All turns are numbered in one order,
    from which each conversation's first number is taken off, so a long conversation is spread
    over tasks.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    numbered = staged(assign_surrogate_keys(rows, order, "number", id_type="long"), "turns")
    spans = numbered.groupBy("conv_id").agg(F.min("number").alias("first"),
                                            F.count(F.lit(1)).alias("n_turns"))
    return numbered.join(spans, "conv_id").select(
        "conv_id", (F.col("number") - F.col("first") + 1).alias("place"), "n_turns", "role", "text")


def with_running_sums(rows: DataFrame, group: list[str], place: str, values: list[str]) -> DataFrame:
    """Replace ``values`` by their sums up to each row, along ``place`` within ``group``.

    Places lie close together.  Each task sums a chunk of them, and the chunks' totals are
    summed in a second step, so a group of any size is spread over tasks.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col(place) / CHUNK))
    keys = [*group, "_chunk"]
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    inside = Window.partitionBy(*keys).orderBy(place)
    sums = {v: F.sum(v).over(inside) + F.col(f"_before_{v}") for v in values}
    return rows.join(offsets, keys).withColumns(sums).select(
        *[c for c in rows.columns if c != "_chunk"])


# ---------------------------------------------------------------- nodes

def _node_key(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth.cast("string"), *[s.cast("string") for s in sums])))


def _memberships(numbered: DataFrame) -> DataFrame:
    """(node, parent, depth, conv_id, is_end, n_bytes): each conversation's beginnings.

    A beginning is told by the sum of its turns' hashes, which cover their places; taking the last
    turn off again gives its parent.
    """
    turn = ["place", "role", "text"]
    hashes = [F.xxhash64(F.lit(seed), *turn) for seed in (1, 2)]
    low = F.lit((1 << 32) - 1)
    halves = [half for h in hashes for half in (h.bitwiseAND(low), F.shiftrightunsigned(h, 32))]
    small = numbered.select(
        "conv_id", "place", (F.col("place") == F.col("n_turns")).alias("is_end"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        *[half.alias(lane) for lane, half in zip(_LANES, halves)],
        *[half.alias(f"own_{lane}") for lane, half in zip(_LANES, halves)])
    sums = with_running_sums(small, ["conv_id"], "place", _LANES)
    return sums.select(
        _node_key(F.col("place"), [F.col(c) for c in _LANES]).alias("node"),
        _node_key(F.col("place") - 1, [F.col(c) - F.col(f"own_{c}") for c in _LANES]).alias("parent"),
        F.col("place").alias("depth"), "conv_id", "is_end", "n_bytes")


def _numbered_nodes(members: DataFrame) -> DataFrame:
    """One row per node with its ``id``; children of one parent have ids in a row, by ``conv_id``."""
    nodes = members.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("n_bytes").alias("n_bytes"))
    order = [F.col("parent").asc_nulls_first(), F.col("conv_id"), F.col("node")]
    return staged(assign_surrogate_keys(nodes, order, "id", id_type="long"), "nodes")


# ---------------------------------------------------------------- the tour

def _enter(node: Column) -> Column:
    return node * 2


def _leave(node: Column) -> Column:
    return node * 2 + 1


def tour_links(nodes: DataFrame) -> DataFrame:
    """(arc, next): the Euler tour as a list; the arc that leaves the root has no next one.

    ``nodes`` has ``id``, ``first`` and ``last`` child (null for a leaf).  The root is node 1, and the
    children of a node have ids in a row.
    """
    node, first, last = F.col("id"), F.col("first"), F.col("last")
    down = nodes.select(_enter(node).alias("arc"),
                        F.coalesce(_enter(first), _leave(node)).alias("next"))
    up = nodes.where(last.isNotNull()).select(_leave(last).alias("arc"), _leave(node).alias("next"))
    lasts = nodes.select(last.alias("id"))
    across = nodes.where("id > 1").join(lasts, "id", "left_anti").select(
        _leave(node).alias("arc"), _enter(node + 1).alias("next"))
    end = nodes.where("id = 1").select(_leave(node).alias("arc"), F.lit(None).cast("long").alias("next"))
    return down.unionByName(up).unionByName(across).unionByName(end)


def _walk(key: tuple, rows: pa.Table) -> pa.Table:
    """Positions of a short list of arcs, from its first one on."""
    arcs = {r["arc"]: r for r in rows.to_pylist()}
    arc = next((a for a, r in arcs.items() if r["previous"] is None), None)
    found, position = [], 0
    while arc is not None:
        position += arcs[arc]["back"]
        found.append((arc, position))
        arc = arcs[arc]["next"]
    return pa.table({"arc": pa.array([a for a, _ in found], pa.int64()),
                     "position": pa.array([p for _, p in found], pa.int64())})


def rank_list(links: DataFrame) -> DataFrame:
    """(arc, position): the place of each arc in the list that ``links`` (arc, next) describes.

    In each round, every arc whose hash is less than both neighbours' leaves the list: about a
    third, and never two in a row.  It tells its neighbours of each other and how far it lay
    behind the one before.  Once at most ``CHUNK`` arcs are left, one task walks along them.
    Then the rounds are undone, the last one first.
    """
    arcs = links.select("arc", "next", F.lit(None).cast("long").alias("previous"), F.lit(0).alias("back"))
    arcs = arcs.unionByName(links.where("next IS NOT NULL").select(
        F.col("next").alias("arc"), F.lit(None).cast("long").alias("next"),
        F.col("arc").alias("previous"), F.lit(1).alias("back")))
    arcs = staged(arcs.groupBy("arc").agg(
        F.max("next").alias("next"), F.max("previous").alias("previous"),
        F.sum("back").cast("long").alias("back")), "arcs")
    removed, round_ = [], 0
    while arcs.count() > CHUNK:
        round_ += 1

        def chance(arc: str) -> Column:
            return F.struct(F.xxhash64(F.lit(round_), arc), arc)

        # Neither end of the list ever leaves it.
        leaves = F.coalesce((chance("arc") < chance("previous")) & (chance("arc") < chance("next"))
                            & F.col("previous").isNotNull() & F.col("next").isNotNull(), F.lit(False))
        marked = arcs.withColumn("leaves", leaves)
        out = marked.where("leaves").drop("leaves")
        removed.append(out.select("arc", "previous", "back"))
        nothing, told = F.lit(None).cast("long"), [F.lit(True).alias("told")]
        messages = out.select(F.col("previous").alias("arc"), "next", nothing.alias("previous"),
                              F.lit(0).cast("long").alias("back"), *told).unionByName(
            out.select(F.col("next").alias("arc"), nothing.alias("next"), "previous", "back", *told))
        rows = marked.where("NOT leaves").drop("leaves").withColumn("told", F.lit(False)).unionByName(
            messages)

        def newest(column: str) -> Column:
            return F.coalesce(F.max(F.when(F.col("told"), F.col(column))),
                              F.max(F.when(~F.col("told"), F.col(column)))).alias(column)

        arcs = staged(rows.groupBy("arc").agg(newest("next"), newest("previous"),
                                              F.sum("back").alias("back")), "arcs")
    positions = arcs.groupBy(F.lit(0).alias("list")).applyInArrow(_walk, "arc long, position long")
    for undone, out in enumerate(reversed(removed), 1):
        before = positions.withColumnsRenamed({"arc": "previous", "position": "before"})
        positions = positions.unionByName(out.join(before, "previous").select(
            "arc", (F.col("before") + F.col("back")).alias("position")))
        positions = staged(positions, "positions")
    return positions


# ---------------------------------------------------------------- the trie

def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and where each conversation ends.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``, and is read as ``numbered_turns`` says;
    further columns are ignored.  ``conversations`` names them all by ``conv_id``, also those without
    turns; by default those with a turn.  Returns two tables.

    Nodes: ``id`` (1 for the root, which has no turns), ``parent_id``, ``conv_id`` (the smallest
    conversation that begins so), ``parent_conv_id``, ``depth``, ``n_convs`` (how many begin so),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, the node included) and
    ``saved_bytes``: what the subtree's texts take less if each node is stored once.

    Ends: ``id`` of the node that is the whole conversation, and ``conv_id``.

    Without any conversation both tables are empty.
    """
    numbered = numbered_turns(turns)
    named = numbered if conversations is None else conversations
    named = staged(named.select(F.col("conv_id").cast("long")).dropna().distinct(), "conversations")
    members = staged(_memberships(numbered), "beginnings")
    zero = F.lit(0).cast("long")
    turnless = named.join(members.select("conv_id"), "conv_id", "left_anti")
    root = named.select(_node_key(zero, [zero] * len(_LANES)).alias("node"),
                        F.lit(None).cast("binary").alias("parent"), zero.alias("depth"), "conv_id",
                        F.lit(False).alias("is_end"), zero.alias("n_bytes"))
    nodes = _numbered_nodes(members.unionByName(root))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", zero),
        "leaf": F.when(F.col("first").isNull(), 1).otherwise(0).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}), "nodes")
    positions = rank_list(tour_links(nodes.select("id", "first", "last")))
    weights = nodes.select(_enter(F.col("id")).alias("arc"), "leaf", "saved")
    along = positions.join(weights, "arc", "left").select(
        F.floor(F.col("arc") / 2).alias("id"), "position", F.coalesce("leaf", zero).alias("leaf"),
        F.coalesce("saved", zero).alias("saved"))
    # Between the two arcs of a node the sums grow by what lies below it.
    below = with_running_sums(along, [], "position", ["leaf", "saved"]).groupBy("id").agg(
        *[(F.max(c) - F.min(c)).alias(f"{c}_below") for c in ("leaf", "saved")])
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"),
                           F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(below, "id").join(parents, "parent", "left").select(
        "id", "parent_id", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children",
        (F.col("leaf") + F.col("leaf_below")).alias("n_leaves"),
        (F.col("saved") + F.col("saved_below")).alias("saved_bytes"))
    ends = members.where("is_end").select("node", "conv_id").join(nodes.select("node", "id"), "node")
    return trie, ends.select("id", "conv_id").unionByName(turnless.select(
        F.lit(1).cast("long").alias("id"), "conv_id"))


# ---------------------------------------------------------------- digests of id lists

def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node in a batch to one text."""
    for batch in batches:
        runs: dict[int, list[int]] = {}
        for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            runs.setdefault(node, []).append(conv_id)
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs, pa.int64()), pa.array([ids[0] for ids in runs.values()], pa.int64()),
             pa.array([",".join(map(str, ids)) for ids in runs.values()], pa.string())],
            names=["id", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas as they come."""
    node, digest = None, None

    def finished(found: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                           pa.array([d for _, d in found], pa.string())],
                                          names=["id", "ends_sha256"])

    for batch in batches:
        found = []
        for i, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if i == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                found.append((node, digest.hexdigest()))
            node, digest = i, hashlib.sha256(ids.encode())
        yield finished(found)
    if node is not None:
        yield finished([(node, digest.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """(id, ends_sha256): a digest of the conversations that end at each node, to tell changes.

    It covers their ids in ascending order, joined by commas.  Ids are sorted and joined over
    many tasks first, so even the task with the most frequent conversation reads few rows.
    """
    runs = (ends.repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id")
            .mapInArrow(_runs, "id long, first long, ids string"))
    return runs.repartition("id").sortWithinPartitions("id", "first").mapInArrow(
        _digests, "id long, ends_sha256 string")
