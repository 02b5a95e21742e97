"""A Merkle tree over a dataset: one root digest, and a proof for every row.

Each row is a leaf. The leaves of a group, in order, are the lowest nodes of
the group's tree; each pair of neighbours makes the node above. The groups'
roots are in turn the leaves of one tree for the whole dataset. A row and its
proof, the digests of the siblings on the way up, give the root again only if
the row is unchanged.

A node's place in its level is written as binary digits, each a column. The
digits are grouped away from the lowest up, and each step nests two nodes in
the one above. That stops after ``LEVELS`` digits, so a block has a bounded
size; the roots of blocks are the nodes of the next round. On the way back,
each block unfolds into its nodes and their proofs, without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.storage import kept_table

#: A block holds up to two to the power of this many nodes.
LEVELS = 10

#: The siblings from a node up to the root. ``left``: the sibling stands before
#: the node. A node without a sibling has a step with a null digest.
PROOF = "array<struct<left:boolean,digest:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 over a row's values. Each is written with its length in bytes,
    so that different rows can't make the same input; a null is ``-``."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf has by its proof."""

    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over the digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["digest"]), ""), 256)


def placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, key, node) with ``place``, counted from 0 in each tree
    by key and digest, and ``levels``, the number of levels above them.

    Rows are sorted by range, so a tree may fill any number of tasks. Only the
    number of rows that each task has of each tree is added up.
    """
    order = ["tree", "key", F.col("node.digest")]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = kept_table(rows.select("tree", "node", F.monotonically_increasing_id().alias("at")), "nodes")
    # The upper bits of such an id are the task, the lower 33 the row's number there.
    rows = rows.withColumn("task", F.shiftright("at", 33))
    tasks = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    tasks = tasks.select(
        F.col("tree").alias("of"), F.col("task").alias("in"), (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    levels = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    found = rows.join(tasks, (F.col("task") == F.col("in")) & F.col("tree").eqNullSafe(F.col("of")))
    return found.select("tree", (F.col("at") + F.col("shift")).alias("place"), levels.alias("levels"), "node")


def rolled_up(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, levels, node) nested into blocks: ``place`` is the
    block's, ``levels`` still counts from the nodes."""
    digits = [f"digit{k}" for k in range(LEVELS)]
    rows = nodes.select(
        "tree", F.shiftright("place", LEVELS).alias("place"), "levels", "node",
        *[F.shiftright("place", k).bitwiseAND(1).cast("int").alias(digit) for k, digit in enumerate(digits)],
    ).repartition("tree", "place")  # every step below groups within this partitioning
    for k, digit in enumerate(digits):
        keys = ["tree", "place", "levels", *digits[k + 1 :]]
        pairs = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("pair"))
        nested = F.transform("pair", lambda p: p["node"])
        both = F.sha2(F.array_join(F.transform("pair", lambda p: p["node"]["digest"]), ""), 256)
        # Above its root, a small tree is passed on as it is.
        digest = F.when(F.col("levels") > k, both).otherwise(F.col("pair")[0]["node"]["digest"])
        rows = pairs.select(*keys, F.struct(digest.alias("digest"), nested.alias("nodes")).alias("node"))
    return rows


def unfolded(blocks: DataFrame) -> DataFrame:
    """The lowest nodes in each block (levels, node, proof, roots), each with
    its proof up to the root."""

    def below(level: int) -> Callable[[Column], Column]:
        def nodes(parent: Column) -> Column:
            pair = parent["node"]["nodes"]

            def node(found: Column, at: Column) -> Column:
                step = F.struct((at == 1).alias("left"), F.get(pair, 1 - at)["digest"].alias("digest"))
                proof = F.when(F.col("levels") > level, F.concat(F.array(step), parent["proof"])).otherwise(parent["proof"])
                return F.struct(found.alias("node"), proof.alias("proof"))

            return F.transform(pair, node)

        return nodes

    found = F.array(F.struct("node", "proof"))
    for level in reversed(range(LEVELS)):
        found = F.flatten(F.transform(found, below(level)))
    return blocks.select("tree", "roots", F.explode(found).alias("found")).select("tree", "roots", "found.*")


def proved(nodes: DataFrame, roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes (tree, place, levels, node) as (tree, roots, node, proof).

    ``roots`` gets one row (tree, place, node) for each tree, whose node is the
    tree's root, and returns its ``proof`` and ``roots``.
    """
    blocks = kept_table(rolled_up(nodes), "blocks")
    tops = blocks.select(
        "tree", "place", F.greatest(F.col("levels") - LEVELS, F.lit(0)).alias("levels"),
        F.struct("node.digest", "place").alias("node"),
    )
    if tops.where("levels > 0").isEmpty():
        above = roots(tops)
    else:
        above = proved(tops, roots).withColumn("place", F.col("node.place"))
    # A block and what lies above it share a key; they meet as two rows of one group.
    above = above.select("tree", "place", "proof", "roots")
    met = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "place")
    return unfolded(met.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("levels", "node", "proof", "roots")]))


def with_proofs(docs: DataFrame, columns: list[str], group: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` without the column ``text``, with ``leaf``, ``proof``,
    ``subroot`` and ``root``.

    A row's leaf covers ``columns``. Each value of ``group``, null too, has a
    tree of its own, whose leaves stand by ``key`` (nulls first); rows that
    share a key stand by digest, so equal rows may swap places without any
    change. Groups stand by name, null first. A null value differs from an
    empty one. Columns of ``docs`` with an added column's name are replaced,
    and an empty table returns no rows.
    """
    no_proof = F.array().cast(PROOF)
    kept = [c for c in docs.columns if c not in ("text", "leaf", "proof", "subroot", "root")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    leaves = docs.select(
        F.col(group).alias("tree"), F.col(key).alias("key"), F.struct(row_digest(*columns).alias("digest"), row.alias("row")).alias("node")
    )

    def dataset_root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", "place", no_proof.alias("proof"), F.col("node.digest").alias("roots"))

    def group_roots(tops: DataFrame) -> DataFrame:
        """The trees' roots as leaves of the dataset's tree."""
        named = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.struct("node.digest", F.col("tree").alias("name")).alias("node"))
        found = proved(placed(named), dataset_root)
        both = F.struct(F.col("node.digest").alias("subroot"), F.col("roots").alias("root"))
        return found.select(F.col("node.name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", both.alias("roots"))

    found = proved(placed(kept_table(leaves, "leaves")), group_roots)
    return found.select("node.row.*", F.col("node.digest").alias("leaf"), "proof", "roots.*")
