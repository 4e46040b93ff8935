"""Published report tables replace the previous result on rerun and keep their order."""

from __future__ import annotations

import os

from opskpi.plans import publish


def test_metric_trend_rerun_replaces(spark, small, scratch):
    path = os.path.join(scratch, "trend")
    first = publish.publish_metric_trend(spark, small, path=path).count()
    again = publish.publish_metric_trend(spark, small, path=path)
    assert again.count() == first
    rows = [(r.site, r.metric, r.week or "") for r in again.collect()]
    assert rows == sorted(rows)


def test_vacancy_report_rerun_replaces_and_orders(spark, small, scratch):
    path = os.path.join(scratch, "vacancies")
    first = publish.publish_vacancy_report(spark, small, path=path).count()
    again = publish.publish_vacancy_report(spark, small, path=path)
    assert again.count() == first
    weeks = [r.week for r in again.collect()]
    assert weeks == sorted(weeks, reverse=True) and all(w.startswith("2024") for w in weeks)
    values = [r.vacancies for r in sorted(again.collect(), key=lambda r: r.week)]
    assert values == sorted(values)


def test_each_run_is_a_new_version_and_a_half_written_one_is_ignored(spark, small, scratch):
    path = os.path.join(scratch, "trend")
    first = publish.publish_metric_trend(spark, small, path=path)
    expected = sorted(tuple(r) for r in first.collect())
    publish.publish_metric_trend(spark, small, path=path)
    assert publish.newest_version(spark, path) == 2
    assert os.path.exists(os.path.join(path, "version=1", "_SUCCESS"))
    # A version folder without the success marker, as a crash mid-write leaves it.
    broken = os.path.join(path, "version=3")
    os.makedirs(broken)
    spark.createDataFrame([("X", "2024-W01", "made-up", 1.0)], "site string, week string, metric string, value double") \
        .toPandas().to_parquet(os.path.join(broken, "part-0.parquet"))
    assert publish.newest_version(spark, path) == 2
    assert sorted(tuple(r) for r in publish.read_published(spark, path).collect()) == expected
    # The next run skips past the broken folder instead of writing into it.
    publish.publish_metric_trend(spark, small, path=path)
    assert publish.newest_version(spark, path) == 4
