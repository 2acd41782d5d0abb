"""Placing documents in shards by descending a weighted hash tree.

The tree has regions, racks and shards. At every level each child draws a
number from the document's id and the child's name, stretched by the child's
weight, and the best draw wins. A document leaves a child only if another
child's weight grew or its own shrank, so a change moves rows only between
subtrees whose weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts in which the rows of one shard are numbered.
SLOT_PARTS = 512


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only shards have a number and a weight of their own."""

    name: str
    children: tuple["Node", ...] = field(default=())
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int = 8, racks: int = 2, per_rack: int = 2) -> Node:
    """Shards 0 to ``shards - 1`` in racks of ``per_rack`` and regions of ``racks``; the last ones may be part filled."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    rows = [Node(f"rack-{i}", tuple(leaves[i:i + per_rack])) for i in range(0, shards, per_rack)]
    return Node("all", tuple(Node(f"region-{i * per_rack}", tuple(rows[i:i + racks])) for i in range(0, len(rows), racks)))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own, so that rows move into that shard and nowhere else.

    For a tree of whole regions this is what ``shard_tree`` gives for one more shard.
    """
    leaf = Node(f"shard-{shard}", shard=shard, own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"region-{shard}", (Node(f"rack-{shard}", (leaf,)),))))


def placed(key: Column, node: Node) -> Column:
    """The shard under ``node`` that the document with ``key`` belongs to."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return placed(key, node.children[0])
    draws = [_draw(key, child) for child in node.children]
    best = F.least(*draws)
    choice = F.when(draws[0] == best, placed(key, node.children[0]))
    for draw, child in zip(draws[1:-1], node.children[1:-1]):
        choice = choice.when(draw == best, placed(key, child))
    return choice.otherwise(placed(key, node.children[-1]))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate: the smallest of several wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(1)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(node.weight))


def assign_shards(docs: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """Give every document its shard in ``tree``, its slot there, and its shard in the ``grown`` tree.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``key``: the id and the tree alone decide), ``shard``, ``slot``
    (numbers the rows of a shard from 0 without gaps) and ``grown_shard``.

    A null text counts as empty. Rows with the same doc_id share a shard and get
    slots of their own; rows without one are placed as if null were an id. An
    empty table gives an empty result.

    Slots are counted in parts of a shard, whose sizes come from one scan of the
    ids, so no task sorts a whole shard. The broadcast table has ``SLOT_PARTS``
    rows a shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    rows = docs.select(key, F.octet_length(text).cast("long").alias("octets"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       placed(key, tree).alias("shard"), placed(key, grown).alias("grown_shard"), _part(key))
    counts = docs.select(placed(key, tree).alias("shard"), _part(key)).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inner = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "octets")
    return (rows.join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", (F.col("octets") + 1).alias("size"), "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.row_number().over(inner) - 1).alias("slot"), "grown_shard"))


def _part(key: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS)).alias("part")
