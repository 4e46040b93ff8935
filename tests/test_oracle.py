"""Every job agrees with its independent DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from helpers import compare, duck
from opskpi.plans import queries as batch_jobs
from opskpi.reference_sql import load_all
from opskpi.streaming import jobs as streaming_jobs

STATEMENTS = load_all()


def job(name):
    return getattr(batch_jobs, name, None) or getattr(streaming_jobs, name)


def folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.abspath(data_root)), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, scratch, name):
    for folder in folders(data_root):
        fn = job(name)
        if fn.__module__ == streaming_jobs.__name__:
            df = fn(spark, folder, work_dir=os.path.join(scratch, os.path.basename(folder)))
        else:
            df = fn(spark, folder)
        problems = compare(df, duck(folder), STATEMENTS[name])
        assert not problems, f"{name} on {folder}: {problems}"
