"""Every report equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

import oracle
from eventrecon import jobs
from eventrecon.reference_sql import BY_REPORT

# The small scale and the copy with nulls, repeated rows and repeated keys.
DATASETS = ("sf0.001", "odd")


def _dataset_dir(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {name}")
    return path


# Reports of the packaged jobs; the search-API reports need a server and are checked elsewhere.
REPORTS = sorted(name for name in BY_REPORT if hasattr(jobs, name))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, data_root, dataset, report, scratch_dir):
    tables = _dataset_dir(data_root, dataset)
    job = getattr(jobs, report)
    kwargs = {"out_dir": scratch_dir} if "out_dir" in job.__code__.co_varnames else {}
    df = job(spark, tables, **kwargs)
    got = [tuple(r) for r in df.collect()]
    cols, want = oracle.duckdb_rows(tables, BY_REPORT[report])
    assert df.columns == cols
    assert oracle.same(got, want), oracle.diff(got, want)
