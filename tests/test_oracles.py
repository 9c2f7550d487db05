"""Every job with a DuckDB statement of its result agrees with it on the shared data folders."""

import pytest

from feedpulse.compare import compare
from feedpulse.oracles import load_oracles
from feedpulse.plans import catalog

ORACLES = load_oracles()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, data_root, folder, name):
    data_dir = data_root / folder
    if not (data_dir / "feed_actions.parquet").exists():
        pytest.skip(f"no {folder} folder")
    job = getattr(catalog, name)
    problems = compare(job(spark, str(data_dir)), str(data_dir), ORACLES[name], digits=7)
    assert not problems, problems
