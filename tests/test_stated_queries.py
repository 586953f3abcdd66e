"""Each ready-made query against the SQL that states its result.

The queries run on realistic tables, on awkward ones by the routes for large data, and on empty ones.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tablewatch.queries import streams
from tests.compare import assert_matches_sql, connect_duckdb
from tests.settings import LARGE_SCALE_SETTINGS, changed_settings
from tests.stated_queries import REFERENCE_SQL

SETTINGS_BY_FOLDER = {
    "sample_dir": {},
    "awkward_dir": LARGE_SCALE_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def comparisons(request, spark):
    """The selected queries' comparisons, started several at a time, because on small data each mostly waits."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [case["query"] for case in cases if case["comparisons"] == request.param]

    # PySpark's setup for the first foreachBatch of a session is not safe to run twice at once.
    one_stream = Lock()

    def compare(query):
        with one_stream if query.__module__ == streams.__name__ else nullcontext():
            result = query(spark, data_dir)
        assert_matches_sql(result, connect_duckdb(data_dir), REFERENCE_SQL[query])

    with changed_settings(spark, SETTINGS_BY_FOLDER[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {query: pool.submit(compare, query) for query in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()
