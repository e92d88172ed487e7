"""Every job runs on empty tables and returns no rows."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pyarrow.parquet as pq
import pytest

import wordtally.plans
import wordtally.streaming

TABLES = ("corpus_files", "file_lines", "held_lines", "file_contents", "job_runs", "count_parts", "documents")


def _jobs():
    found = []
    for package in (wordtally.plans, wordtally.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(fn).parameters.values())
                is_job = (
                    [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                )
                if fn.__module__ == module.__name__ and not name.startswith("_") and is_job:
                    found.append(fn)
    return found


JOBS = _jobs()


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        table = pq.read_table(f"{tiny_dir}/{t}.parquet")
        pq.write_table(table.slice(0, 0), str(folder / f"{t}.parquet"))
    return str(folder)


def test_jobs_found():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_job_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
