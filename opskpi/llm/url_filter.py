"""URL verdicts: host rules first, gradient-boosted trees on lexical features for all the rest.

URLs that a rule decides are the labelled examples. The trees see only how an address is built
(length, depth, digits, entropy, parameters, and how often hosts of its suffix were allowed), so
they carry the rules' judgement over to addresses that no rule names.

Odd input: a null URL, or one without `://`, has an empty host and path, fits no rule and is
judged by its features; without labelled URLs of both kinds everything undecided is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 12
    depth: int = 4
    seed: int = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it has no `://`."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Name of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, rule.name).otherwise(found)
    return found


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is built."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    entropy = F.aggregate(
        F.array_distinct(F.array_remove(F.split(url, ""), "")), F.lit(0.0),
        lambda total, c: total - _share(url, c, size) * F.log2(_share(url, c, size)))
    return {
        "length": F.length(url), "host_length": F.length(host), "labels": _count(host, "."),
        "depth": _count(path, "/"), "path_length": F.length(path),
        "digit_share": _count(url, "0123456789") / size, "hyphens": _count(url, "-_"),
        "parameters": _count(url, "&="), "entropy": entropy,
    }


def _share(text: Column, character: Column, size: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / size


def judge_urls(pages: DataFrame, rules: list[UrlRule], settings: TreeSettings = TreeSettings()) -> DataFrame:
    """page_id, host, path, rule and verdict (`allow` or `block`) of every page.

    The suffix statistic covers the suffixes of labelled URLs. Those are suffixes of the rules'
    hosts, so it is no larger than the list of rules for any number of suffixes.
    """
    host, path = host_and_path(F.col("url"))
    cut = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.verdict)])
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    known = cut.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]).alias("ruled"),
        F.regexp_extract("host", r"[^.]*$", 0).alias("suffix"), *(c.cast("double").alias(n) for n, c in features.items()))
    labelled = known.filter(F.col("ruled").isNotNull()).withColumn("label", (F.col("ruled") == "allow").cast("double"))

    counts = labelled.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("allowed")).collect()
    total, allowed = sum(r["n"] for r in counts), sum(r["allowed"] for r in counts)
    result = ["page_id", "host", "path", "rule"]
    if not 0 < allowed < total:
        return known.select(*result, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    prior = allowed / total
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["suffix"], (r["allowed"] + 20 * prior) / (r["n"] + 20))])
    suffix = F.coalesce(shares[F.col("suffix")], F.lit(prior)).alias("suffix_allowed")

    assembler = VectorAssembler(inputCols=[*features, "suffix_allowed"], outputCol="features")
    trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=settings.seed, stepSize=0.3)
    model = trees.fit(assembler.transform(labelled.select("label", *features, suffix)).select("label", "features"))
    judged = model.transform(assembler.transform(known.select(*result, "ruled", *features, suffix)))
    learnt = F.when(F.col("prediction") == 1, "allow").otherwise("block")
    return judged.select(*result, F.coalesce("ruled", learnt).alias("verdict"))
