"""The manifest against a tree built by hand in memory. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplytics.llm.merkle_manifest import folded_root, merkle_manifest, path_digest, row_digest

COLUMNS = "doc_id long, lang string, text string, rank string, tree string, node string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and for each node what stands left and right of its path."""
    members, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j, n in enumerate(nodes[i:i + 2]):
                for m in members[i + j]:
                    paths[m].append(("".join(nodes[i:i + j]), "".join(nodes[i + j + 1:i + 2])))
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def by_hand(rows):
    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text)))
    groups = {lang: [(x[1] if x[0] else None, x[2]) for x in sorted(groups[lang])]
              for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    subroots = [tree([x for _, x in members]) for members in groups.values()]
    root, above = tree([s for s, _ in subroots])
    return sorted(((doc_id, digest, subroot, root, [tuple(p) for p in path + up])
                   for members, (subroot, paths), up in zip(groups.values(), subroots, above)
                   for (doc_id, digest), path in zip(members, paths)), key=str)


def manifest(docs, digits=2):
    return merkle_manifest(docs, row_digest(F.col("doc_id"), F.col("text")), "lang", "doc_id", {"doc_id": F.col("doc_id")}, digits)


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (37, 4, 5, 1, 16), (3,) * 9])
def test_proofs_match_a_tree_built_by_hand(spark, sizes):
    rows = [(100 * g + 7 * i % 64, ["é", None, "", "b", "a", "z"][g] if g < 6 else f"g{g}", f"text {i}", "1", "2", "3") for g, n in enumerate(sizes) for i in range(n)]
    found = manifest(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [(b.left, b.right) for b in r.path]) for r in found), key=str) == by_hand(rows)


def test_odd_rows_and_changed_ones(spark):
    rows = [(None, None, None), (None, None, None), (1, None, ""), (1, None, "x" * 100_000), (2, "a", "日本"), (2, "a", "日本"), (3, "a", None)]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], COLUMNS)
    found = manifest(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("path")))
    found = found.withColumn("changed", folded_root(row_digest(F.col("doc_id"), F.lit("another text")), F.col("path"))).withColumn("proof", path_digest(F.col("path"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [(b.left, b.right) for b in r.path]) for r in found), key=str) == by_hand(rows)
    for r in found:
        assert r.folded == r.root != r.changed
        assert r.proof == h(*[b.left + b.right for b in r.path])
    assert manifest(docs.limit(0)).count() == 0
