"""Every job with a SQL spec returns the same rows as its reference query."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import pytest

from shelfline import plans, streaming
from shelfline.sql_specs import SQL_FILES, load_sql
from tests.comparing import assert_matches_sql, connect
from tests.conftest import folder_from_environment
from tests.odd_tables import write_tables


def _table_jobs() -> dict:
    jobs = {}
    module_iters = (
        pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
        for pkg in (plans, streaming)
    )
    for module_info in chain.from_iterable(module_iters):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]:
                jobs[name] = function
    return jobs


JOBS = _table_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & SQL_FILES.keys())
CASES = [(name, tables) for name in JOBS_WITH_SQL for tables in ("given", "odd")]
CASES += [
    (name, "empty") for name in sorted(JOBS) if ".steps." not in JOBS[name].__module__
]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    generated_dirs = {"odd": odd_dir, "empty": empty_dir}

    def run_case(name: str, tables: str) -> None:
        sf_dir = (
            generated_dirs.get(tables)
            or f"{folder_from_environment('TEST_DATA_DIR')}/sf0.001"
        )
        result_df = JOBS[name](spark.newSession(), sf_dir)
        if tables == "empty":
            assert result_df.collect() == []
        else:
            with connect(sf_dir) as connection:
                assert_matches_sql(result_df, connection, load_sql(name))

    selected = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    cases = sorted((case["name"], case["tables"]) for case in selected)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), sorted(CASES))
def test_job_returns_expected_rows(outcomes, name, tables):
    outcomes[name, tables].result()
