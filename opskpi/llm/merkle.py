"""Merkle manifest of a text table: one root digest for all documents, and a proof for each of them.

Documents are the leaves of one tree for each language, ordered by id; the trees' roots, ordered by
language, are the leaves of a last tree over them. Every eight neighbours are hashed into one node.

Proofs are made for blocks of neighbouring leaves together. A block works out which nodes its
leaves' paths need and cannot derive from the leaves themselves, fetches this smallest set once, derives the
nodes that the paths share, and writes out each leaf's own proof from them.

Odd input: a null in any column is hashed as `-`, which no value is; documents without a language
form a tree of their own, before all others; repeated rows are leaves of their own; an empty table
has no proofs; other columns play no part in a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.ordering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8
BLOCK = FAN**4  # leaves that are proved together
TOP = -1        # number of the tree over the languages' roots


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length before it; `changed` replaces some fields."""
    def framed(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, FIELDS)).cast("binary"), 256)


def digest_of(digests: Iterator[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def siblings_run(place: int, size: int) -> range:
    """Places that are hashed together with `place`, in a level of `size` nodes."""
    start = place - place % FAN
    return range(start, min(start + FAN, size))


def missing_nodes(places: set[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of all nodes that the paths of these leaves need and the leaves do not yield themselves."""
    level = 0
    while size > 1:
        parents = {p // FAN for p in places}
        for parent in parents:
            yield from ((level, k) for k in siblings_run(parent * FAN, size) if k not in places)
        places, size, level = parents, -(-size // FAN), level + 1


def derive_nodes(known: dict[tuple[int, int], str], places: set[int], size: int) -> str:
    """Add all nodes above these leaves to `known`; returns the tree's root."""
    level = 0
    while size > 1:
        places, below = {p // FAN for p in places}, size
        for parent in places:
            known[level + 1, parent] = digest_of(known[level, k] for k in siblings_run(parent * FAN, below))
        size, level = -(-size // FAN), level + 1
    return known[level, 0]


def fold(known: dict[tuple[int, int], str], place: int, size: int, digest: str, proof: list[str]) -> str:
    """Root that a leaf's digest leads to; the siblings it is hashed with are added to `proof`."""
    level = 0
    while size > 1:
        run = [known[level, k] for k in siblings_run(place, size)]
        own = place % FAN
        proof += run[:own] + run[own + 1:]
        run[own] = digest
        digest = digest_of(run)
        place, size, level = place // FAN, -(-size // FAN), level + 1
    return digest


@dataclass
class Manifest:
    """`leaves` (carried columns, tree, size, place, leaf), `nodes` (tree, level, place, digest) and the number of trees."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def _levels(leaves: DataFrame, most: int, folder: str) -> DataFrame:
    """All nodes of trees given by their leaves (tree, size, place, digest); the largest has `most` leaves."""
    spark = leaves.sparkSession
    level = 0
    leaves.write.parquet(f"{folder}/level=0")
    while most > 1:
        below = spark.read.parquet(f"{folder}/level={level}").filter("size > 1")
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = below.groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("parent")).agg(run.alias("run")).select(
            "tree", F.ceil(F.col("size") / FAN).alias("size"), F.col("parent").alias("place"),
            F.sha2(F.array_join("run.digest", "").cast("binary"), 256).alias("digest"))
        most, level = -(-most // FAN), level + 1
        above.write.parquet(f"{folder}/level={level}")
    return spark.read.parquet(folder)


def build_manifest(docs: DataFrame, folder: str, carried: tuple[str, ...] = ()) -> Manifest:
    """Hash every document and all nodes above; `carried` columns go along with the leaves."""
    spark = docs.sparkSession
    # Written before sorting: finding the ranges to sort by would otherwise hash all texts once more.
    docs.select(leaf_digest().alias("leaf"), F.col("lang").alias("tree_lang"), F.struct("doc_id", *carried).alias("own")).write.parquet(
        f"{folder}/hashed")
    placed = number_rows(spark.read.parquet(f"{folder}/hashed"), ["tree_lang", "own.doc_id", "leaf"], f"{folder}/ordered")
    spans = placed.groupBy("tree_lang").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    trees = number_rows(spans, ["tree_lang"], f"{folder}/trees").withColumnRenamed("position", "tree").withColumnRenamed(
        "tree_lang", "lang")
    placed.join(trees, F.col("tree_lang").eqNullSafe(F.col("lang"))).select(
        "own", "leaf", "tree", "size", (F.col("position") - F.col("first")).alias("place")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    found = trees.agg(F.count("*").alias("trees"), F.coalesce(F.max("size"), F.lit(0)).alias("most")).head()
    nodes = _levels(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")), found["most"], f"{folder}/nodes")
    roots = nodes.filter("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(found["trees"]).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    top = _levels(roots, found["trees"], f"{folder}/top")
    columns = ["tree", "level", "place", "digest"]
    return Manifest(leaves, nodes.select(columns).union(top.select(columns)), found["trees"])


def prove(manifest: Manifest, chosen: DataFrame, presented: Column) -> DataFrame:
    """Check `presented` leaf digests of `chosen` rows of the manifest's leaves against the root.

    Returns the rows' `own` columns with leaf, subroot and root as the manifest has them, the
    digest of the proof (all siblings from the leaf to the root), and the root that the presented
    leaf and that proof lead to.
    """
    trees = manifest.trees
    block = F.floor(F.col("place") / BLOCK).alias("block")
    asked = chosen.select("own", "leaf", "tree", "size", "place", block, presented.alias("presented"))

    def find_missing(leaves: pd.DataFrame) -> pd.DataFrame:
        tree, block = int(leaves["tree"].iloc[0]), int(leaves["block"].iloc[0])
        own = [(tree, *node) for node in missing_nodes(set(leaves["place"].tolist()), int(leaves["size"].iloc[0]))]
        top = [(TOP, *node) for node in missing_nodes({tree}, trees)]
        return pd.DataFrame([(tree, block, *node) for node in own + top], columns=["for_tree", "for_block", "tree", "level", "place"])

    def expand(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        tree, size = int(leaves["tree"].iloc[0]), int(leaves["size"].iloc[0])
        own, top = ({(level, place): digest for of, level, place, digest in zip(
            fetched["tree"], fetched["level"], fetched["place"], fetched["digest"]) if (of == TOP) == is_top} for is_top in (False, True))
        places = leaves["place"].tolist()
        own.update(((0, place), leaf) for place, leaf in zip(places, leaves["leaf"]))
        top[0, tree] = subroot = derive_nodes(own, set(places), size)
        root = derive_nodes(top, {tree}, trees)
        rows = []
        for place, digest in zip(places, leaves["presented"]):
            proof: list[str] = []
            folded = fold(top, tree, trees, fold(own, place, size, digest, proof), proof)
            rows.append((subroot, root, digest_of(proof), folded))
        made = pd.DataFrame(rows, columns=["subroot", "root", "proof_sha256", "folded_root"])
        return pd.concat([leaves[["place", "tree", "leaf"]].reset_index(drop=True), made], axis=1)

    missing = asked.select("tree", "size", "place", "block").groupBy("tree", "block").applyInPandas(
        find_missing, "for_tree long, for_block long, tree long, level int, place long")
    fetched = missing.join(manifest.nodes, ["tree", "level", "place"])
    proofs = asked.select("tree", "block", "size", "place", "leaf", "presented").groupBy("tree", "block").cogroup(
        fetched.groupBy("for_tree", "for_block")).applyInPandas(
        expand, "place long, tree long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return asked.select("own", "tree", "place").join(proofs, ["tree", "place"]).select(
        "own.*", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
