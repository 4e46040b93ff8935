from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from opskpi.llm import passage_quality, toxicity
from opskpi.llm.supervised import fit_on_sample, labelled_sample

WORDS = [a + b + c for a in ("ba", "co", "di", "fu", "ge") for b in ("ra", "lo", "mi", "nu") for c in ("s", "t", "n", "")]


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_learns_words_and_spares_clean_texts():
    # Made-up insults stand in for toxic words.
    rng = random.Random(3)
    texts, labels = [], []
    for k in range(4000):
        words = prose(rng).split()
        if k % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["grumbox!", "Zonkhead,", "FLEEBER"])
        texts.append(" ".join(words))
        labels.append(int(k % 4 == 0))
    model = toxicity.fit_ftrl(pa.array(texts[:3000]), np.array(labels[:3000]))
    scores = toxicity.score_texts(pa.array(texts[3000:]), model, model.lookup())
    truth = np.array(labels[3000:]) == 1
    assert (scores[truth] >= 0.7).mean() > 0.9
    assert (scores[~truth] < 0.7).mean() > 0.98


def test_quality_learns_from_document_labels():
    rng = random.Random(4)
    texts = []
    for k in range(400):
        good = prose(rng, 150)
        texts.append(good if k % 2 else good[:300] + " ".join("$$$ ### &&&" for _ in range(60)))
    labels = np.arange(400) % 2
    model = passage_quality.fit_mil(pa.array(texts[:300]), labels[:300])
    scores = passage_quality.score_texts(pa.array(texts[300:]), model)
    assert ((scores >= 0.5) == (labels[300:] == 1)).mean() > 0.95


def test_passages_cover_the_whole_text():
    texts = pa.array(["", "x" * 1001, "é" * 500])
    features, offsets = passage_quality.encode_passages(texts)
    assert np.diff(offsets).tolist() == [1, 3, 3]
    assert np.isfinite(features).all()


def test_a_score_depends_on_its_text_alone():
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(1, 200)) + rng.choice(["", "$$$", "é"]) for _ in range(120)] + ["", "x"]
    model = passage_quality.fit_mil(pa.array(texts), np.arange(len(texts)) % 2)
    together = passage_quality.score_texts(pa.array(texts), model)
    assert np.allclose(together[::-1], passage_quality.score_texts(pa.array(texts[::-1]), model), atol=1e-5)
    assert np.allclose(together, [passage_quality.score_texts(pa.array([t]), model)[0] for t in texts], atol=1e-5)


def test_sample_is_bounded_and_odd_rows_are_scored(spark, make_docs):
    docs = make_docs([(k, f"text {k}") for k in range(40)] + [(None, None), (40, None), (41, ""), (3, "text 3")],
                     extra=["score", "label"])
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(None, 1), (5, None), (6, 7)],
                                   "doc_id long, toxic int")
    sample, shift = labelled_sample(docs, labels, "toxic", F.col("doc_id") != 0, 10)
    assert {r.label: r["count"] for r in sample.dropDuplicates(["doc_id"]).groupBy("label").count().collect()} == {
        0: 10, 1: 10}
    assert abs(shift - np.log(20 / 19)) < 1e-9
    model = fit_on_sample(sample, toxicity.fit_ftrl)
    scores = toxicity.toxicity_scores(docs, model).collect()
    assert len(scores) == 44
    assert all(0 <= r.score <= 1 for r in scores)
    nothing = fit_on_sample(sample.limit(0), passage_quality.fit_mil)
    assert {r.score for r in passage_quality.quality_scores(docs, nothing).collect()} == {0.5}
    assert passage_quality.keep_good_documents(docs, nothing, 0.3).columns == docs.columns
