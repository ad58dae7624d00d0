"""Prefix trie of conversations: what a model could save by reading shared beginnings once.

Each distinct sequence of first turns is a node. Texts do not move: a turn is
known by its digest, a node by a digest of its turns that long conversations
can work out in parts. Totals over subtrees are rolled up by bands of fixed
height: a node adds to its ancestors within its band only, and the nodes on the
borders between bands form a trie of their own, a band's height lower, whose
totals are found the same way before they count in the band above. A trie of
depth d thus takes log(d) rounds, and no node adds to more than ``height``
others in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.session import checkpoint

#: Turn numbers of a conversation that are ordered together.
_PART = 64

_MEASURES = ("n_leaves", "saved_tokens")


def with_depth(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with ``depth``, the place of each in its conversation from 1, and ``n_turns`` of that.

    Turns are ordered by ``turn``, null first, then by the columns ``order``. A
    long conversation is cut by turn number, so no task orders all of it.
    """
    part = F.coalesce(F.floor(F.col("turn") / _PART), F.lit(-(1 << 62)))
    cut = turns.withColumn("_part", part)
    sizes = cut.groupBy("conv_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("n_turns"))
    local = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy("turn", *order))
    placed = cut.withColumn("_local", local).join(sizes, ["conv_id", "_part"])
    return placed.withColumn("depth", F.col("_before") + F.col("_local")).drop("_part", "_local", "_before")


def _with_above(rows: DataFrame, height: int) -> DataFrame:
    """``rows`` with ``above``: the ancestors from the top of the band down to the parent."""
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / height)).orderBy("depth")
    return rows.withColumn("above", F.collect_list("parent").over(band.rowsBetween(Window.unboundedPreceding, 0)))


def _paths(turns: DataFrame, height: int) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent``, ``above``, ``chars`` and ``last`` for every turn.

    A node is the exclusive or of digests of its turns together with their
    places, which a band takes over from the bands before it as two numbers.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    signs = {f"sign{i}": F.xxhash64(F.lit(i), role, text) for i in (0, 1)}
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(16)).alias("head"), F.char_length(text).cast("long").alias("chars"), *[c.alias(name) for name, c in signs.items()]
    )
    placed = with_depth(short, "role", "head", *signs).select(
        "conv_id",
        "depth",
        "chars",
        (F.col("depth") == F.col("n_turns")).alias("last"),
        F.floor((F.col("depth") - 1) / height).alias("band"),
        *[F.xxhash64(F.lit(i), "depth", *signs).alias(f"own{i}") for i in (0, 1)],
    )
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = placed.groupBy("conv_id", "band").agg(*[F.bit_xor(f"own{i}").alias(f"all{i}") for i in (0, 1)])
    bands = bands.select("conv_id", "band", *[F.coalesce(F.bit_xor(f"all{i}").over(before), F.lit(0)).alias(f"before{i}") for i in (0, 1)])
    upto = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.select("*", *[F.bit_xor(f"own{i}").over(upto).alias(f"upto{i}") for i in (0, 1)]).join(bands, ["conv_id", "band"])
    node = [F.col(f"before{i}").bitwiseXOR(F.col(f"upto{i}")) for i in (0, 1)]
    parent = [c.bitwiseXOR(F.col(f"own{i}")) for i, c in enumerate(node)]
    rows = joined.select("conv_id", "depth", "chars", "last", F.struct(*node).alias("node"), F.struct(*parent).alias("parent"))
    return _with_above(rows, height)


def _root() -> Column:
    return F.struct(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _totals(paths: DataFrame, nodes: DataFrame, deepest: int, height: int) -> DataFrame:
    """``node`` and the sum of each measure over its subtree, for all ``nodes`` and their root."""
    own = nodes.select("node", "depth", "above", *_MEASURES)
    if deepest >= height:
        # What lies below a border node within its band belongs to it in the trie of the border nodes.
        border = (F.col("depth") % height == 0) & (F.col("depth") > 0)
        inside = own.where(~border & (F.col("depth") > height)).select(F.col("above")[0].alias("node"), *_MEASURES)
        weights = own.where(border).select("node", *_MEASURES).unionByName(inside).groupBy("node").agg(*[F.sum(m).alias(m) for m in _MEASURES])
        outer = paths.where(border).select("conv_id", (F.col("depth") / height).cast("long").alias("depth"), "node", F.col("above")[0].alias("parent"))
        outer = checkpoint(_with_above(outer, height))
        outer_nodes = outer.groupBy("node").agg(F.first("depth").alias("depth"), F.first("above").alias("above"))
        complete = _totals(outer, checkpoint(outer_nodes.join(weights, "node")), deepest // height, height)
        complete = complete.select("node", F.struct(*_MEASURES).alias("complete"))
        passed_on = own.join(complete, "node", "left").select("above", *[F.coalesce(F.col("complete")[m], F.col(m)).alias(m) for m in _MEASURES])
    else:
        passed_on = own
    upwards = passed_on.select(F.explode("above").alias("node"), *_MEASURES)
    return own.select("node", *_MEASURES).unionByName(upwards).groupBy("node").agg(*[F.sum(m).alias(m) for m in _MEASURES])


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in blocks all over the cluster; the blocks of a node then
    pass through its hash one after the other and are never held together.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", 13).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], batch["node"].type), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], batch["node"].type), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(run, f"node {blocks.schema['node'].dataType.simpleString()}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns; the root has none. Its
    members are the conversations that begin with it.

    ======================  =====================================================
    ``conv_id``, ``depth``  its smallest member and its number of turns
    ``parent_conv_id``      ``conv_id`` of the node with one turn less; null at the root
    ``n_convs``             members
    ``n_children``          nodes with one turn more
    ``n_leaves``            childless nodes in its subtree, itself included
    ``saved_tokens``        characters that need no second reading in its subtree: those of
                            each node's last turn times its members but one
    ``ends_sha256``         digest of the members without further turns
    ======================  =====================================================

    Turns of a null number come first; those of equal numbers are ordered by
    role and text, where texts alike for 16 characters follow their digest. Null
    roles and texts are empty ones. Turns without ``conv_id`` are left out.
    ``conversations`` may add ids (``conv_id``) that have no turns. Without any
    conversation there are no nodes. Other columns are ignored.
    """
    paths = checkpoint(_paths(turns.select("conv_id", "turn", "role", "text"), height))
    ended = paths.where("last").select("conv_id", "node")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ended, "conv_id", "left_anti")
        ended = ended.unionByName(silent.withColumn("node", _root()))
    ended = checkpoint(ended)
    shared = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.bool_and("last").alias("childless"), F.first(F.struct("depth", "parent", "above", "chars")).alias("same")
    )
    below = shared.select("node", "conv_id", "n_convs", "childless", "same.*")
    empty = F.array().cast(paths.schema["above"].dataType)
    root = ended.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.bool_and(F.col("node") == _root()).alias("childless")).where("n_convs > 0")
    root = root.select(_root().alias("node"), "*", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(paths.schema["parent"].dataType).alias("parent"), empty.alias("above"), F.lit(0).cast("long").alias("chars"))
    nodes = below.unionByName(root).select(
        "*", F.col("childless").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    )
    nodes = checkpoint(nodes)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    sums = _totals(paths, nodes, deepest, height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    kept = nodes.select("node", "conv_id", "depth", "parent", "n_convs").join(sums, "node").join(children, "node", "left").join(_id_digests(ended), "node", "left")
    return kept.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
