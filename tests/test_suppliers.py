"""Supplier spellings. All names are made up for the tests."""

from __future__ import annotations

import os
import unicodedata
from itertools import combinations

import duckdb

from opskpi.operators.suppliers import WORD, supplier_matches
from opskpi.plans import queries

from test_cases import frame


def slip(a, b):
    """Whether one letter added, dropped or changed, or two neighbours swapped, turns one word into the other."""
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:k] + long[k + 1:] == short for k in range(len(long)))
    where = [k for k, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(a) == len(b) and (len(where) == 1 or len(where) == 2 and where[1] == where[0] + 1
                                 and a[where[0]:where[1] + 1] == b[where[0]:where[1] + 1][::-1])


def by_all_pairs(counts, codes):
    """Groups found by comparing every two names."""
    def words(name):
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M")).lower()
        found = WORD.findall(plain)
        return found[:-1] if len(found) > 1 and found[-1] in codes else found

    def match(a, b):
        if len(a) != len(b):
            return False
        odd = [(x, y) for x, y in zip(a, b) if x != y]
        return not odd or len(odd) == 1 and all(len(w) >= 6 and w.isalpha() for w in odd[0]) and slip(*odd[0])

    group = {n: {n} for n in counts}
    cut = {n: words(n) for n in counts}
    for a, b in combinations(counts, 2):
        if group[a] is not group[b] and match(cut[a], cut[b]):
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(group[n], key=lambda m: (-counts[m], m)) for n in counts}


def test_spellings_equal_a_comparison_of_all_pairs(spark, scratch):
    counts = {"Northmead Dairy": 5, "Northmead Dairy av": 1, "NORTHMEAD DAIRY ": 1, "Nortmead Dairy": 1, "Norhtmead Dairy": 1,
              "Northmaed Dairies": 1, "Amber Foods": 2, "Ember Foods": 2, "Linden Mills": 1, "Linden Mills Ltd": 1, "AV": 1, "Bakery 24h": 1,
              "Bakery 25h": 1, "Çedar Valley": 1, "Cedar  Valley": 1, "Cedar Valleys": 1, "Cedar Vallay": 1, "": 1, "--": 1, "Valley": 1,
              "Valey": 1, "Harvest1 Co": 1, "Harvest2 Co": 1, "aabbcc": 1, "aabcbc": 1, "aacbbc": 1, "abcdefg": 1, "bcdefg": 1, "acdefg": 1}
    lines = frame(spark, "po_lines", [dict(supplier=n) for n, k in counts.items() for _ in range(k)] + [dict(supplier=None)])
    prices = frame(spark, "sku_prices", [dict(site_code="AV"), dict(site_code=None)])
    got = supplier_matches(lines, prices, scratch + "/run").collect()
    assert {r.supplier_raw: r.order_lines for r in got} == counts
    assert {r.supplier_raw: r.supplier for r in got} == by_all_pairs(counts, {"av"})


def test_spellings_of_the_order_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    counts = dict(duckdb.execute(f"SELECT supplier, count(*) FROM '{folder}/po_lines.parquet' WHERE supplier IS NOT NULL GROUP BY 1").fetchall())
    codes = {c for c, in duckdb.execute(f"SELECT DISTINCT lower(site_code) FROM '{folder}/sku_prices.parquet'").fetchall()}
    got = {r.supplier_raw: r.supplier for r in queries.supplier_matches(spark, folder).collect()}
    assert got == by_all_pairs(counts, codes)
