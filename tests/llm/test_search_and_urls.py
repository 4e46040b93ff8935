from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opskpi.llm import kd_search
from opskpi.llm.url_filter import UrlRule, judge_urls

RULES = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"),
         UrlRule("www.example.com", "/en/", "allow")]


@pytest.mark.parametrize(("shard", "scale"), [(4096, 1.0), (50, 1.0), (50, 1e12)])
def test_top_k_equals_all_scores(spark, scratch, monkeypatch, shard, scale):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", shard)
    random = np.random.default_rng(shard)
    rows = [(k, (scale * np.round(v, 1)).tolist()) for k, v in enumerate(random.standard_normal((300, 6)))]
    rows += [(400 + k, rows[k][1]) for k in range(20)]  # ties
    odd = [(600, None), (650, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (700, [float("nan")] * 6), (None, rows[0][1]), (750, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    out = kd_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5, scratch + "/search")
    scaled = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    want = set()
    for i in (i for i in scaled if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(scaled[i], v, strict=True)), j) for j, v in scaled.items() if j != i)
        want |= {(i, k + 1, j, min(-s, 2**63 - 1)) for k, (s, j) in enumerate(best[:5])}
    got = {tuple(r) for r in out.collect()}
    assert {r[:2] for r in got} == {r[:2] for r in want}
    assert got == want or scale > 1 and max(r[3] for r in want) == 2**63 - 1


def test_few_vectors(spark, scratch):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, vector array<float>")
    assert [tuple(r) for r in kd_search.top_k(vectors, F.lit(True), 5, scratch + "/a").orderBy("query_id").collect()] == [
        (0, 1, 1, 256 * 256 * 3), (1, 1, 0, 256 * 256 * 3)]
    assert kd_search.top_k(vectors.limit(0), F.lit(True), 5, scratch + "/b").count() == 0


def test_rules_and_learnt_verdicts(spark):
    urls = ["http://WWW.Example.com/en/a?b#c", "https://example.com/en/", "http://a.example.com/en/x", "http://b.com",
            "http://b.com/", "x://host?q=/en/", None, "no scheme", "http://notcom/", "http://c.com/a?x://y/en/"]
    many = [f"http://site{k}.example.com/en/{k}{k}?id={k}&x={k * 7}" for k in range(60)]
    many += [f"http://page.com/story{k}" for k in range(60)]
    pages = spark.createDataFrame([*enumerate(urls + many), (900, "http://site9.example.org/en/99?id=9&x=63"),
                                   (901, "http://page.org/story5")], "page_id long, url string")
    out = {r.page_id: tuple(r)[1:] for r in judge_urls(pages.withColumn("rule", F.lit("mine")), RULES).collect()}
    assert out[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert out[1] == ("example.com", "/en/", "example.com/en/", "block")
    assert out[2][2:] == ("example.com/en/", "block")
    assert out[3][:3] == ("b.com", "", None)
    assert out[4] == ("b.com", "/", "com/", "allow")
    assert out[5][:3] == ("host", "", None)
    assert out[6][:3] == out[7][:3] == ("", "", None)
    assert out[8][:3] == ("notcom", "/", None)
    assert out[9] == ("c.com", "/a", "com/", "allow")
    assert {v[3] for v in out.values()} == {"allow", "block"}
    assert (out[900][3], out[901][3]) == ("block", "allow")


def test_suffixes_without_examples_are_judged_alike(spark):
    # Both unknown suffixes have the same letters, so only a statistic of another suffix could part them.
    urls = [f"http://page.com/{k * k}" for k in range(40)] + [f"http://page.net/{k * k}" for k in range(80)]
    pages = spark.createDataFrame([*enumerate(urls), (900, "http://page.support/81"), (901, "http://page.troppus/81")],
                                  "page_id long, url string")
    rules = [UrlRule("com", "/", "allow"), UrlRule("net", "/", "block")]
    out = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert (out[0], out[40], out[900], out[901]) == ("allow", "block", "block", "block")


def test_without_examples_everything_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0
