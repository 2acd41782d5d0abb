"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are ranked within their group, and a rank's binary digits say where the row
stands in its group's tree. Ranks are cut into blocks. In a block, the digit
columns are grouped away one after the other, the last digit first; each grouping
joins two nodes to their parent, which keeps them as nested structs. In the end a
block is one row that holds its whole subtree, and a transform walks down from its
top and gives every leaf the digests beside its path.

The tops of the blocks are the leaves of the next layer, and so on up to one top a
group. The groups' tops form a last tree in the same way. What lies above a block
comes back down as one row a block; rows themselves are never joined to digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplytics.llm.tables import written

#: Binary digits of the rank within a block; a block has at most two to this power leaves.
BLOCK_DIGITS = 6


def digest(*texts: Column) -> Column:
    """The SHA-256 digest of all texts one after the other, as hexadecimal text."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and what stands to the ``left`` and ``right`` of its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """The digest of all digests beside a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda b: F.concat(b["left"], b["right"])), "").cast("binary"), 256)


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Number the rows of each group from 0 in ``rank``; also add the group's ``size`` and its own number ``tree``.

    Rows are sorted over all tasks; only counts per task and group meet in one place.
    """
    rows = written(rows.orderBy(group, *order).withColumn("_place", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("_place", 33)
    counts = rows.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    sizes = (counts.groupBy(F.col("_group").alias("_same")).agg(F.sum("_rows").alias("size"))
             .withColumn("tree", (F.row_number().over(Window.orderBy("_same")) - 1).cast("long")))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .join(sizes, F.col("_group").eqNullSafe(F.col("_same"))))
    return (rows.join(counts, (part == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*rows.columns, "tree", "size", (F.col("_place") - F.col("_first") + F.col("_before")).alias("rank")).drop("_place"))


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _height(size: Column) -> Column:
    """How many times ``size`` nodes must be joined in pairs until one is left."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _block(nodes: DataFrame, digits: int) -> DataFrame:
    """Gather ``nodes(tree, rank, height, node)`` to one row a block, as ``(tree, rank, height, node)``.

    ``height`` says how many levels of the tree lie above the nodes; where a block
    has more, its top passes unchanged. It stays that of the nodes in the block.
    """
    names = [f"digit_{i}" for i in range(digits)]
    bits = [F.shiftright("rank", i).bitwiseAND(F.lit(1)).cast("int").alias(name) for i, name in enumerate(names)]
    nodes = nodes.select("tree", F.shiftright("rank", digits).alias("block"), "height", "node", *bits).repartition("tree", "block")
    for level, name in enumerate(names):
        pair = F.sort_array(F.collect_list(F.struct(name, "node")))
        below = F.transform("pair", lambda child: child["node"])
        joined = digest(F.array_join(F.transform("pair", lambda child: child["node"]["digest"]), ""))
        top = F.when(F.col("height") > level, joined).otherwise(F.col("pair")[0]["node"]["digest"])
        nodes = (nodes.groupBy("tree", "block", "height", *names[level + 1:]).agg(pair.alias("pair"))
                 .select("tree", "block", "height", *names[level + 1:], F.struct(top.alias("digest"), below.alias("below")).alias("node")))
    return nodes.withColumnRenamed("block", "rank")


def _layers(nodes: DataFrame, digits: int) -> list[DataFrame]:
    """The blocks of all layers, from the nodes up to one block a tree."""
    layers = []
    while True:
        blocks = written(_block(nodes, digits), "manifest-blocks")
        layers.append(blocks)
        if not blocks.agg(F.max("rank")).first()[0]:
            return layers
        nodes = blocks.select("tree", "rank", F.greatest(F.col("height") - digits, F.lit(0)).alias("height"),
                              F.struct(F.col("node.digest").alias("digest"), F.col("rank").alias("row")).alias("node"))


def _leaves(node: Column, path: Column, level: int) -> Column:
    """All nodes that a block was made of, each with the path from it to the root."""
    if level == 0:
        return F.array(F.struct(node.alias("node"), path.alias("path")))

    def step(child: Column, i: Column) -> Column:
        other = F.coalesce(F.get(node["below"], 1 - i)["digest"], F.lit(""))
        beside = F.struct(F.when(i == 1, other).otherwise("").alias("left"), F.when(i == 0, other).otherwise("").alias("right"))
        return _leaves(child, F.concat(F.when(F.col("height") >= level, F.array(beside)).otherwise(_no_path()), path), level - 1)

    return F.flatten(F.transform(node["below"], step))


def _descend(layers: list[DataFrame], above: DataFrame, digits: int) -> DataFrame:
    """The nodes of the lowest layer, each with its ``path``.

    ``above`` has a row for the top of each tree: ``tree``, ``rank`` 0, its ``path``
    to the root, and columns that hold for the whole tree.
    """
    common = [c for c in above.columns if c not in ("tree", "rank", "path")]
    for blocks in reversed(layers):
        found = (blocks.join(above, ["tree", "rank"])
                 .select("tree", *common, F.explode(_leaves(F.col("node"), F.col("path"), digits)).alias("leaf"))
                 .select("tree", *common, "leaf.node.row", "leaf.node.digest", "leaf.path"))
        above = found.select("tree", F.col("row").alias("rank"), "path", *common)
    return found


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: dict[str, Column], digits: int = BLOCK_DIGITS) -> DataFrame:
    """One root digest for all ``rows``, and for each of them the proof that it belongs to it.

    ``leaf`` gives a row's digest, such as ``row_digest``. The rows of a ``group``
    are taken by ascending ``order``; rows that are equal there follow by digest.
    Two nodes in a row are joined to the digest of their digests, a last one alone
    to that of its own, until one is left, the subroot. The groups' subroots, by
    ascending group with null first, make the root in the same way.

    Returns the columns that ``keep`` names, and ``leaf``, ``subroot``, ``root`` and
    ``path``: what stands to the ``left`` and ``right`` on each level from the leaf
    up, empty where nothing does. Nulls in any column are values of their own.
    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    leaves = written(rows.select(F.col(group).alias("_of"), F.col(order).alias("_by"), leaf.alias("digest"),
                                 F.struct(*[c.alias(name) for name, c in keep.items()]).alias("row")), "manifest-leaves")
    placed = ranked(leaves, "_of", "_by", "digest")
    layers = _layers(placed.select("tree", "rank", _height(F.col("size")).alias("height"), F.struct("digest", "row").alias("node")), digits)
    tops = layers[-1].select(F.lit(0).cast("long").alias("all"), F.col("tree").alias("rank"), F.col("node.digest").alias("digest"))
    sizes = tops.groupBy("all").agg(F.count("*").alias("size"))
    upper = _layers(tops.join(sizes, "all").select(F.col("all").alias("tree"), "rank", _height(F.col("size")).alias("height"),
                                                   F.struct("digest", F.col("rank").alias("row")).alias("node")), digits)
    root = upper[-1].select("tree", "rank", _no_path().alias("path"), F.col("node.digest").alias("root"))
    subroots = _descend(upper, root, digits).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("rank"), "path",
                                                    F.col("digest").alias("subroot"), "root")
    return _descend(layers, subroots, digits).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
