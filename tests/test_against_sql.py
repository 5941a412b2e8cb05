"""Check each job that has a reference SQL query against DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cauris.errors import DataError
from cauris.ingest import jobs as ingest
from cauris.plans import jobs as plans
from cauris.session import session_settings
from tests.helpers import LARGE_DATA_CONFIG, assert_matches_sql
from tests.odd_tables import make_edge_case_tables
from tests.rows import write_tables
from tests.statements import REFERENCE_SQL

JOBS_REJECTING_EMPTY_INPUT = {
    plans.run_end_to_end,
    ingest.load_raw_tables,
    ingest.ingest_daily_rates,
    ingest.backfill_rates,
    ingest.ingest_country_indicators,
    ingest.calibration_table,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, tmp_path_factory):
    """Run the selected comparisons concurrently, since serial runs would leave most cores idle."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    data_dirs = {
        "sample": str(sample_data / "sf0.01"),
        "odd": edge_case_dir,
        "odd_as_if_large": edge_case_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(job, tables: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs[tables]
        if tables == "empty" and job in JOBS_REJECTING_EMPTY_INPUT:
            with pytest.raises(DataError):
                job(session, data_dir)
            return
        with session_settings(
            session, LARGE_DATA_CONFIG if tables == "odd_as_if_large" else {}
        ):
            assert_matches_sql(job(session, data_dir), REFERENCE_SQL[job], data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test: pool.submit(run_comparison, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "odd_as_if_large", "empty"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, comparisons, job, tables):
    comparisons[request.node].result()
