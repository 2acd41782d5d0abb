"""Shards where a tree grows, against draws worked out row by row."""

import math

from pyspark.sql import functions as F

from shoplytics.llm.sharding import assign_shards, shard_tree, with_new_region


def test_a_grown_tree_is_the_tree_of_one_more_shard():
    assert with_new_region(shard_tree(8), 8) == shard_tree(9)
    assert with_new_region(shard_tree(4), 4) == shard_tree(5)


def test_every_document_descends_to_its_best_draws(spark):
    tree, grown = shard_tree(8), shard_tree(9)
    docs = spark.createDataFrame([(i, f"text {i % 7}", "x") for i in range(300)] + [(None, None, "x")], "doc_id long, text string, shard string")
    names = set()

    def gather(node):
        names.add(node.name)
        for child in node.children:
            gather(child)

    gather(grown)
    hashes = docs.select("doc_id", *[F.xxhash64("doc_id", F.lit(n)).alias(n) for n in sorted(names)]).collect()

    def place(row, node):
        while node.children:
            node = min(node.children, key=lambda c: -math.log((((row[c.name] & (2**64 - 1)) >> 11) + 1) / 2.0**53) / c.weight)
        return node.shard

    wanted = {r.doc_id: (place(r, tree), place(r, grown)) for r in hashes}
    found = assign_shards(docs, tree, grown).collect()
    assert {r.doc_id: (r.shard, r.grown_shard) for r in found} == wanted
    assert all(new in (old, 8) for old, new in wanted.values())
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
