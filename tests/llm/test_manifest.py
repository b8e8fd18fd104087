"""The Merkle manifest against a plain construction."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from quarry.llm.manifest import build_manifest, document_manifest, fold, leaf_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes: list[str], fanout: int = 8) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for every leaf its siblings left and right on each level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, owners = [sha(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in owners[i]] for run in runs]
    return nodes[0], paths


def expected(leaves: list[tuple]) -> dict:
    """(tree, order, leaf) to (subroot, root, proof)."""
    trees = defaultdict(list)
    for tree, order, leaf in leaves:
        trees[tree].append((order is not None, order or 0, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb([leaf for *_, leaf in sorted(trees[n])]) for n in names}
    root, upper = climb([tops[n][0] for n in names])
    return {(n, leaf): (tops[n][0], root, tops[n][1][i] + upper[j]) for j, n in enumerate(names) for i, (*_, leaf) in enumerate(sorted(trees[n]))}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {"a": 600, None: 65, "é": 1, "z": 64, "Z": 2}, {str(i): 1 + i % 3 for i in range(20)}])
def test_manifest_equals_plain_tree(spark, sizes):
    rows = [(tree, i * 7 % n if i else None, sha(str(tree), str(i)), "kept") for tree, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "tree string, order long, leaf string, root string")
    got = build_manifest(df, "tree", "order", "leaf")
    plain = expected([r[:3] for r in rows])
    found = got.withColumn("folded", fold("leaf", "proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, [tuple(x) for x in r.proof]) == plain[r.tree, r.leaf] and r.folded == r.root
    assert build_manifest(df.limit(0), "tree", "order", "leaf").count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    df = spark.createDataFrame([("a", 1, "x")] * 9 + [("a", None, "y")], "tree string, order long, leaf string")
    rows = build_manifest(df, "tree", "order", "leaf").collect()
    assert len(rows) == 10 and {r.root for r in rows} == {climb(["y"] + ["x"] * 9)[0]}


def test_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(None, "-", "é"), (1, None, ""), (12, "1:-", "long " * 50_000)], "a long, b string, c string")
    assert [r[0] for r in df.select(leaf_digest("a", "b", "c")).collect()] == [sha(written(r)) for r in df.collect()]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_documents_are_proved_and_tampering_shows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    leaf = {i: sha(written((i, d.source, d.lang, d.n_chars, d.text))) for i, d in docs.items()}
    plain = expected([(d.lang, i, leaf[i]) for i, d in docs.items()])
    rows = document_manifest(spark, tables).collect()
    assert len(rows) == len(docs)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in rows:
        d = docs[r.doc_id]
        subroot, root, proof = plain[d.lang, leaf[r.doc_id]]
        changed = d.text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        folded = sha(written((r.doc_id, d.source, d.lang, d.n_chars, d.text.translate(lower)))) if changed else leaf[r.doc_id]
        for left, right in proof:
            folded = sha(left, folded, right)
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (leaf[r.doc_id], subroot, root, folded, folded == root)
        assert r.proof_sha256 == sha(*(left + right for left, right in proof))
