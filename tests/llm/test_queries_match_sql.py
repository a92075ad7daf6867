import duckdb
import pyarrow as pa
import pytest

from salesift.llm import expected, queries
from tests.support import bag

EXPECTED_SQL = {
    queries.repeated_passages: expected.REPEATED_PASSAGES,
    queries.benchmark_contamination: expected.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected_table = pa.table(connection.sql(EXPECTED_SQL[query]))
    actual_table = query(spark, str(data_dir)).toArrow()
    assert (actual_table.column_names, actual_table.schema.types) == (
        expected_table.column_names,
        expected_table.schema.types,
    )
    assert bag(actual_table) == bag(expected_table)
