"""The tree of shared conversation beginnings, with totals of every subtree.

A node stands for a distinct sequence of first turns. Two 64-bit fingerprints
name it: each turn is hashed together with its place, and the hashes of all
turns so far are combined by exclusive or. A parent's name follows from its
child's, and long conversations can be fingerprinted in blocks.

Totals of subtrees are rolled up in bands of fixed height. Every node adds its
values to its ancestors within its band only. Then the totals at the tops of
the bands are completed among themselves, in bands again, and each adds its
own to the band above it. A node is copied ``height`` times at most, and the
number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.sources.sinks import materialize

#: Levels of a band.
HEIGHT = 8
#: Turn numbers that share a block, and conversation ids that are hashed in one piece.
BLOCK, PIECE = 1024, 4096
NODE = ["a", "b"]


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, up_a, up_b, n_chars)``: the nodes on each conversation's way, from the root on.

    ``up_a`` and ``up_b`` name the parent; ``n_chars`` is the length of a node's last turn.
    Places and fingerprints run on within blocks of turns and then across the
    few blocks of each conversation, so a very long one spreads over many tasks.
    """
    block, order = ["conv_id", "block"], [F.asc_nulls_first("turn"), "role_text", "text_role"]
    within = Window.partitionBy(*block).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.expr(f"CAST(turn AS LONG) div {BLOCK}"), F.lit(-(1 << 62))).alias("block"),
        F.xxhash64(role, text).alias("role_text"),
        F.xxhash64(text, role).alias("text_role"),
        F.length(text).cast("long").alias("n_chars"),
    )
    # An explicit exchange: what a union claims about its partitions can't be relied on.
    rows = rows.repartition(*block)
    sizes = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = rows.withColumn("place", F.row_number().over(within)).join(sizes, block)
    rows = rows.withColumn("depth", F.col("place") + F.col("before"))
    rows = rows.withColumn("own_a", F.xxhash64("depth", "role_text", "text_role"))
    rows = rows.withColumn("own_b", F.xxhash64("text_role", "role_text", "depth"))
    codes = rows.groupBy(*block).agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    codes = codes.select(*block, *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in NODE])
    rows = rows.join(codes, block)
    for c in NODE:
        rows = rows.withColumn(c, F.col(f"before_{c}").bitwiseXOR(F.bit_xor(f"own_{c}").over(so_far)))
    ups = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in NODE]
    rows = rows.select("conv_id", F.struct("depth", *NODE, *ups, "n_chars").alias("node"))
    root = F.when(F.col("node.depth") == 1, F.array(_root())).otherwise(F.array())
    return rows.select("conv_id", F.inline(F.concat(root, F.array("node"))))


def _root() -> Column:
    values = {"depth": 0, "a": 0, "b": 0, "up_a": None, "up_b": None, "n_chars": 0}
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in values.items()])


def _rolled_up(own: DataFrame, path: DataFrame, values: list[str], deepest: int, height: int) -> DataFrame:
    """``(a, b, *values)``: each node's values summed over its subtree.

    ``own`` has a row ``(conv_id, level, a, b, *values)`` per node, and ``path``
    the nodes ``(conv_id, level, a, b)`` on the way to it.
    """
    band = F.expr(f"level div {height}")
    steps = path.select("conv_id", band.alias("band"), F.col("level").alias("step"), *NODE)

    def climb(rows: DataFrame, to: Column) -> DataFrame:
        """Add each row to the nodes above it, and to itself, in one band."""
        moved = rows.drop(*NODE).withColumn("band", to).join(steps, ["conv_id", "band"]).where("step <= level")
        return moved.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])

    inside = climb(own, band)
    if deepest < height:
        return inside
    inside = materialize(inside, "trie_bands")
    top = F.col("level") % height == 0
    tops = own.where(top).drop(*values).join(inside, NODE).withColumn("level", band)
    done = _rolled_up(tops, path.where(top).withColumn("level", band), values, deepest // height, height)
    below = tops.drop(*values).join(done, NODE).where("level > 0").withColumn("level", F.col("level") * height)
    return inside.unionByName(climb(below, band - 1)).groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its comma-joined pieces, which arrive side by side and in order."""
    node = digest = None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first; turns of equal
    number follow the order of a hash of their content. Null roles and texts
    are empty. ``conversations`` lists more ``conv_id`` that may have no turn:
    they only belong to the root. Rows without a ``conv_id`` are ignored.

    ``conv_id`` and ``depth`` name a node by the smallest conversation that
    begins with it; ``parent_conv_id`` names its parent likewise, null for the
    root. ``n_convs``: conversations that begin with the node; ``n_children``:
    distinct next turns; ``n_leaves``: nodes without children in its subtree;
    ``saved_tokens``: characters that need no second reading if every node of
    the subtree is read once; ``ends_sha256``: digest of the ascending ids, joined by
    commas, of conversations that end there. Without conversations there is no row.
    """
    members = materialize(conversation_prefixes(turns), "trie_members")
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        silent = ids.join(members.where("depth = 0"), "conv_id", "left_anti")
        members = members.unionByName(materialize(silent.select("conv_id", F.inline(F.array(_root()))), "trie_silent"))

    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "up_a", "up_b", "n_chars")],
    )
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    nodes = materialize(nodes, "trie_nodes")

    values = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
    }
    level = F.col("depth").alias("level")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    own = nodes.select("conv_id", level, *NODE, *[v.alias(name) for name, v in values.items()])
    totals = _rolled_up(own, members.select("conv_id", level, *NODE), list(values), deepest, height)

    last = members.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node"))
    piece = F.expr(f"conv_id div {PIECE}").alias("piece")
    ends = last.groupBy("node.a", "node.b", piece).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ends = ends.select(*NODE, "piece", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "piece").drop("piece")
    ends = ends.mapInArrow(_joined_digests, "a LONG, b LONG, ends_sha256 STRING")

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["up_a", "up_b"], "left").join(totals, NODE).join(ends, NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
