"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Every row becomes a leaf digest.  The leaves of one part of the data (a source, say) form a tree
in which every run of three neighbours becomes the digest of their concatenation; the parts'
digests form a tree likewise.  A row's proof lists the siblings on its way to the root, so a row
can be checked against the published root alone.

Trees are cut into aligned blocks of 6,561 leaves.  Each block's digest is computed in one group.  Then
blocks exchange digests in a butterfly: in each round every block swaps the digest of the
subtree it belongs to with one partner from each of the two neighbouring subtrees, and all of them
compute the parent's digest themselves.  After a logarithmic number of rounds every block knows
the root and the upper part of the proofs, and no pass down the tree is needed.  Where the last
subtree is incomplete, its members serve several partners each.

Rows: every row counts, repeated ones as well; equal keys are ordered by their leaf.  Nulls in
fields are told from empty texts.  An empty table has no rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import saved
from ledgerlens.llm.hot_keys import join_hot_keys
from ledgerlens.operators.ordering import global_row_number

FANOUT = 3
#: Levels of a tree within one block.
DEPTH = 8
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as byte count, colon and value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to; another root than the published one means the row was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _levels(nodes: list[str], depth: int, alone: bool) -> list[list[str]]:
    """A block's nodes and those above them, up to its root; a block that isn't ``alone`` has all levels."""
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= depth:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_roots(nodes: DataFrame, depth: int) -> DataFrame:
    """``tree``, ``block``, ``blocks`` (of the tree) and the digest of each block as ``node``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        blocks = -(-table.column("size")[0].as_py() // FANOUT ** depth)
        root = _levels(table.column("node").to_pylist(), depth, blocks == 1)[-1][0]
        return pa.table({"tree": table.column("tree")[:1], "block": table.column("block")[:1], "blocks": [blocks], "node": [root]})

    return nodes.select("tree", "block", "place", "size", "node").groupBy("tree", "block").applyInArrow(
        run, "tree long, block long, blocks long, node string")


def _butterfly(blocks: DataFrame) -> DataFrame:
    """Add to every block its tree's root as ``node`` and the siblings above it as ``proof``."""
    state = blocks.withColumn("proof", F.array().cast(PROOF))
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        own = F.floor(F.col("block") / width)
        last = F.floor((F.col("blocks") - 1) / width)
        low = F.col("block") % width
        members = lambda subtree: F.least(F.lit(width), F.col("blocks") - subtree * width)
        run = F.floor(own / FANOUT) * FANOUT
        # a receiver per subtree: the member at the sender's place, or all those that an incomplete subtree must serve
        receivers = F.flatten(F.transform(F.sequence(run, F.least(run + FANOUT - 1, last)), lambda subtree: F.when(
            low < members(subtree), F.sequence(subtree * width + low, subtree * width + members(subtree) - 1, members(own)))
            .otherwise(F.array().cast("array<bigint>"))))
        to = F.when(F.col("blocks") > width, receivers).otherwise(F.array("block"))
        sent = state.select("tree", "blocks", "node", F.col("block").alias("sender"), own.alias("at"), "proof", F.explode(to).alias("block"))
        mine = F.col("sender") == F.col("block")
        met = sent.groupBy("tree", "block", "blocks").agg(
            F.array_sort(F.collect_list(F.struct("at", "node"))).alias("run"),
            F.first(F.when(mine, F.col("proof")), ignorenulls=True).alias("proof"))
        place = F.floor(F.col("block") / width)
        joined = lambda kept: F.array_join(F.transform(F.filter("run", kept), lambda x: x["node"]), "")
        level = F.struct(joined(lambda x: x["at"] < place).alias("left"), joined(lambda x: x["at"] > place).alias("right"))
        climbs = F.col("blocks") > width
        state = met.select(
            "tree", "block", "blocks", F.when(climbs, F.sha2(joined(lambda x: F.lit(True)), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(climbs, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"))
        width *= FANOUT
    return state


def _with_proofs(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """``nodes`` with the columns of their block in ``above`` (``subroot``, ``root``) and their whole ``proof``."""
    others = [c for c in nodes.columns if c not in ("tree", "block", "place", "size")]
    schema = nodes.select(*others, F.lit("").alias("subroot"), F.lit("").alias("root"), F.lit(None).cast(PROOF).alias("proof")).schema

    def run(table: pa.Table, block: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        count = len(table)
        levels = _levels(table.column("node").to_pylist(), depth, table.column("size")[0].as_py() <= FANOUT ** depth)[:-1]
        left, right, heads = [], [], []
        for nodes_ in levels:
            heads.append(len(left))
            for i in range(len(nodes_)):
                begin = i - i % FANOUT
                left.append("".join(nodes_[begin:i]))
                right.append("".join(nodes_[i + 1:begin + FANOUT]))
        upper = block.column("proof")[0].as_py()
        first = len(left)
        left += [level["left"] for level in upper]
        right += [level["right"] for level in upper]
        at = np.arange(count)
        places = [head + at // FANOUT ** level for level, head in enumerate(heads)] + [np.full(count, first + i) for i in range(len(upper))]
        wanted = np.stack(places, axis=1) if places else np.zeros((count, 0), dtype=np.int64)
        pool = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * wanted.shape[1], pa.int32()), pool.take(pa.array(wanted.ravel())))
        constant = lambda name: pa.array(block.column(name).to_pylist() * count, pa.string())
        return pa.Table.from_arrays([*(table.column(c) for c in others), constant("subroot"), constant("root"), proofs], names=[*others, "subroot", "root", "proof"])

    keys = ("tree", "block")
    return nodes.groupBy(*keys).cogroup(above.select(*keys, "subroot", "root", "proof").groupBy(*keys)).applyInArrow(run, schema)


def merkle_manifest(rows: DataFrame, leaf: Column, part: str, order: str, keep: list[str], depth: int = DEPTH) -> DataFrame:
    """The columns ``keep`` of every row with its ``leaf``, its part's ``subroot``, the ``root`` and its ``proof``.

    Leaves of one ``part`` are in the order of the whole number ``order``; parts are in byte order,
    null first.  Blocks hold ``3 ** depth`` leaves; the result doesn't depend on it.
    """
    # a key without nulls that sorts like the part itself
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("part"), F.col(order).alias("order"), leaf.alias("node"), F.struct(*keep).alias("kept"))
    numbered = global_row_number(leaves, [F.col("part"), F.col("order"), F.col("node")], "position")
    trees = saved(numbered.groupBy("part").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")))
    place = F.col("position") - F.col("tree")
    nodes = (join_hot_keys(numbered.drop("order"), trees, "part", "size")
             .select("tree", F.floor(place / FANOUT ** depth).alias("block"), place.alias("place"), "size", "node", "kept"))
    inner = saved(_butterfly(saved(_block_roots(nodes, depth))))

    count = trees.count()
    tops = global_row_number(inner.where("block = 0").select(F.col("tree").alias("inner"), "node"), [F.col("inner")], "position")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), F.floor((F.col("position") - 1) / FANOUT ** depth).alias("block"),
                       F.col("position").alias("place"), F.lit(count).cast("long").alias("size"), "node", "inner")
    outer = _butterfly(saved(_block_roots(tops, depth))).withColumn("subroot", F.col("node")).withColumnRenamed("node", "root")
    outer = _with_proofs(tops, outer, depth).select(F.col("inner").alias("tree"), "root", F.col("proof").alias("upper"))
    above = inner.withColumnRenamed("node", "subroot").join(outer, "tree").withColumn("proof", F.concat("proof", "upper"))
    return _with_proofs(nodes, above, depth).select("kept.*", F.col("node").alias("leaf"), "subroot", "root", "proof")
