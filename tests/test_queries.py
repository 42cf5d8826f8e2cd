"""Tests that compare each built-in query with its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from metrikeep.cli import discover_queries
from metrikeep.plans import sql
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()
SQL_STATEMENTS = sql.load_statements()

# Queries whose reference SQL covers every column except file sizes.
QUERIES_WITH_PARTIAL_SQL = {
    "snapshot_profiles": ("snapshot_contents", ["n_bytes"]),
    "recompress_export": ("archived_series_sums", ["bytes_fast", "bytes_archive"]),
}

# Approximate queries and ML models; their accuracy is tested in separate modules.
QUERIES_WITHOUT_SQL = {
    "approx_active_items",
    "approx_noisy_trap_sources",
    "approx_value_percentiles",
    "cluster_daily_profiles",
    "mine_log_patterns",
    "predict_long_problems",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
RESULT_COLUMNS = dict(
    line.split(": ") for line in COLUMNS_FILE.read_text().splitlines()
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="class")
def checked_writes(spark) -> Iterator[None]:
    """Check the physical plan of every intermediate write for unscalable operators."""
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget

    def get_checked_writer(df: DataFrame) -> DataFrameWriter:
        assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "write", property(get_checked_writer))
        yield


def check(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_scalable(result)
    assert ", ".join(map(" ".join, result.dtypes)) == RESULT_COLUMNS[name]
    if name in QUERIES_WITHOUT_SQL:
        result.collect()
        return
    statement_name, ignored_columns = QUERIES_WITH_PARTIAL_SQL.get(name, (name, []))
    assert_matches_sql(
        result.drop(*ignored_columns), SQL_STATEMENTS[statement_name], data_dir
    )


def test_every_sql_statement_returns_rows_on_edge_case_data(awkward_dir):
    connection = connect_duckdb(awkward_dir)
    for name, statement in SQL_STATEMENTS.items():
        assert connection.sql(statement).to_arrow_table().num_rows > 0, name


class BaseQueryTests:
    folder_fixture: str

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark) -> Iterator[dict[str, Future]]:
        """Check the selected queries concurrently, since small queries leave most cores idle."""
        data_dir = request.getfixturevalue(cls.folder_fixture)
        names = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.cls is cls
        ]
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(check, spark, name, data_dir) for name in names}
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, checks, name):
        checks[name].result()


class TestOnDeliveredTables(BaseQueryTests):
    folder_fixture = "small_data_dir"


@pytest.mark.usefixtures("tiny_slices", "checked_writes")
class TestOnAwkwardTablesWithHeavyKeys(BaseQueryTests):
    folder_fixture = "awkward_dir"


class TestOnEmptyTables(BaseQueryTests):
    folder_fixture = "empty_dir"
