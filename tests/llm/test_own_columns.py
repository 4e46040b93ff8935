from __future__ import annotations

import pytest

from opskpi.llm import near_dedup, personal_data, quality_rules

NAMES = ["_row", "_cut", "_n", "_clean", "_counts", "_rules", "_text", "_spans", "_terms", "_hashes", "own_1", "with.dot"]
TEXT = " ".join(f"Sentence {n} tells of {n * 7} different things that people saw." for n in range(12))


@pytest.mark.parametrize("operator", ["clean", "dedup", "personal"])
def test_columns_of_any_name_come_back(make_docs, scratch, operator):
    docs = make_docs([(1, TEXT)]).selectExpr("*", *[f"'{name} mine' as `{name}`" for name in NAMES])
    run = {"clean": lambda: quality_rules.clean_documents(docs), "dedup": lambda: near_dedup.keep_one_of_each(docs, scratch + "/a"),
           "personal": lambda: personal_data.sanitise(docs, scratch + "/a")}[operator]
    out = run()
    assert out.columns == docs.columns
    assert out.collect() == docs.collect()
