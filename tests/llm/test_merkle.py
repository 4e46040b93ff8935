from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opskpi.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])))


def levels(nodes):
    """All levels of a tree, and each leaf's siblings up to the root."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place // 8 * 8
            proofs[k] += [d for j, d in enumerate(nodes[start:start + 8], start) if j != place]
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], proofs


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {}
    for lang in langs:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        built[lang] = levels([leaf(r) for r in trees[lang]])
    root, tops = levels([built[lang][0] for lang in langs])
    return sorted((str(r[0]), leaf(r), built[lang][0], root, sha("".join(proof + top)))
                  for lang, top in zip(langs, tops) for r, proof in zip(trees[lang], built[lang][1]))


def made(count):
    langs = ["en", "en", "en", "fr", None, "", "é"]
    rows = [(k * 7, f"s{k % 3}" if k % 5 else None, langs[k % 7], k if k % 4 else None, f"Text {k} é" if k % 6 else None, "mine")
            for k in range(count)]
    return [*rows, *rows[3:5], (None, None, None, None, None, "mine"), (-5, "", "one", 0, "", "mine")]


@pytest.mark.parametrize("block", [8, 64, 4096])
def test_proofs_equal_a_whole_tree(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = made(700)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    manifest = merkle.build_manifest(docs, scratch + "/run")
    got = merkle.prove(manifest, manifest.leaves, F.col("leaf")).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)


def test_changed_documents_fail_and_a_few_need_few_nodes(spark, scratch):
    rows = made(300)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("now", merkle.leaf_digest(text=F.upper("text")))
    manifest = merkle.build_manifest(docs, scratch + "/run", ("now",))
    chosen = manifest.leaves.filter("own.doc_id in (7, 14, 21, 1400)")
    got = {r.doc_id: r for r in merkle.prove(manifest, chosen, F.col("own.now")).collect()}
    proofs = {row[0]: row[4] for row in expected(rows)}
    assert {k: r.proof_sha256 for k, r in got.items()} == {k: proofs[str(k)] for k in (7, 14, 21, 1400)}
    assert not any(r.verified or r.folded_root == r.root for r in got.values())


def test_missing_nodes_are_the_fewest():
    assert sorted(merkle.missing_nodes(set(range(16)), 20)) == [(1, 2)]
    assert sorted(merkle.missing_nodes({0}, 9)) == [*((0, k) for k in range(1, 8)), (1, 1)]
    assert list(merkle.missing_nodes({0}, 1)) == []


@pytest.mark.parametrize("rows", [[], [(1, "s", "en", 1, "only", "mine")]])
def test_tables_of_none_and_one(spark, scratch, rows):
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), scratch + "/run")
    got = merkle.prove(manifest, manifest.leaves, F.col("leaf")).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got] == [(leaf(r),) * 3 + (sha(""), True) for r in rows]
