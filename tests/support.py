"""Helpers to build test tables and compare results. All test people and orders are fictional."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from salesift import schemas
from salesift.queries import expected
from salesift.queries.inputs import INPUT_SCHEMAS, table_path

AS_OF = datetime(2026, 10, 1)

PRODUCTS = [
    {
        "sku": sku,
        "product_name": name,
        "category": category,
        "list_price": Decimal(price),
    }
    for sku, name, category, price in [
        ("SKU-1", "Kettle", "Kitchen", "10.00"),
        ("SKU-2", "Spade", "Garden", "24.99"),
        ("SKU-3", 'Lamp 12"', "Lighting", "0.05"),
        ("SKU-4", "Leaflet", "Free", "0.00"),
    ]
]
VALID_RAW_VALUES = {
    "order_date": "2025-03-04 10:20:30",
    "status": "paid",
    "customer_email": "ada@example.com",
    "customer_name": "Ada Lind",
    "country": "Poland",
    "city": "Lodz",
    "sku": "SKU-1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "quantity": "2",
    "unit_price": "10.00",
}


def raw_row(src_row, **changes):
    """Build a valid export row with its own order ID, overriding fields with ``changes``."""
    return {
        "src_row": src_row,
        "order_id": f"ORD-{src_row}",
        **VALID_RAW_VALUES,
        **changes,
    }


def make_message(message_id, src_row, minute=None, **changes):
    """Build a feed message, deriving its export time from its ID unless ``minute`` is given."""
    exported_at = datetime(2026, 8, 1) + timedelta(
        minutes=message_id if minute is None else minute
    )
    return {
        "message_id": message_id,
        "exported_at": exported_at,
        **raw_row(src_row, **changes),
    }


def make_clean_line(src_row, quantity=2, unit_price="10.00", **changes):
    """Build the clean line for ``raw_row(src_row)``, overriding fields with ``changes``."""
    typed_values = {
        "ordered_at": datetime(2025, 3, 4, 10, 20, 30),
        "quantity": quantity,
        "unit_price": Decimal(unit_price),
        "line_total": quantity * Decimal(unit_price),
    }
    values = {**raw_row(src_row), **typed_values, **changes}
    return {name: values[name] for name in schemas.LINES.names}


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_export_df(spark, rows):
    return make_df(spark, rows, schemas.EXPORT)


def make_master_df(spark, products=PRODUCTS):
    return make_df(spark, products, schemas.MASTER)


def write_inputs(data_dir, **tables):
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def bag(table):
    """Return the rows of a DataFrame or Arrow table as an unordered multiset."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(result, query_name, data_dir):
    """Assert that Arrow table ``result`` matches the reference SQL's columns, types and rows."""
    reference = run_sql(expected.sql(query_name), data_dir)
    assert result.column_names == reference.column_names
    assert result.schema.types == reference.schema.types
    actual, reference = bag(result), bag(reference)
    missing = list(reference - actual)[:5]
    unexpected = list(actual - reference)[:5]
    assert (missing, unexpected) == ([], [])


def assert_equals_rebuild(version, data_dir, rows, messages, products=PRODUCTS):
    """Assert that the version's tables match a full SQL rebuild after upserting ``messages``."""
    write_inputs(data_dir, sales_export=rows, export_feed=messages)
    merged = run_sql(expected.sql("upsert_export_feed"), data_dir).to_pylist()
    write_inputs(data_dir, sales_export=merged, product_master=products)
    query_by_table = {
        "lines": "clean_lines",
        "rejects": "reject_rows",
        "changes": "change_log",
        "monthly_kpis": "export_to_reports",
    }
    for table, query_name in query_by_table.items():
        rows = version[table].drop("month") if table == "lines" else version[table]
        assert_matches_sql(rows.toArrow(), query_name, data_dir)


def run_concurrently(function, keys):
    """Call ``function`` for each key in a thread pool and return the completed futures by key.

    On small tables, query planning dominates the runtime and one thread can't parallelize it.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {key: pool.submit(function, key) for key in keys}


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording(describe=physical_plan):
    """Yield a list that captures ``describe(df)`` for each write or collect within the context.

    A job often returns just a scan of its output, so that plan doesn't show the work it did.
    """
    captured = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            captured.append(
                describe(self._df if isinstance(self, DataFrameWriter) else self)
            )
            return action(self, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
        (DataFrame, "collect"),
    ]
    with ExitStack() as patches:
        for cls, name in actions:
            patches.enter_context(
                patch.object(cls, name, wrap_action(getattr(cls, name)))
            )
        yield captured


def file_scans(rows):
    """Return the required columns and root paths of each file scan in the plan."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [
        (
            set(scan.requiredSchema().names()),
            scan.relation().location().rootPaths().mkString(" "),
        )
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    ]


def count_repartitioned_rows(rows, column):
    """Sum the row counts of all repartition and rebalance nodes that output ``column``."""
    spark = rows.sparkSession
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    total = 0
    nodes = [rows._jdf.queryExecution().analyzed()]
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        is_repartition = node.nodeName().startswith(("Rebalance", "Repartition"))
        if is_repartition and column in list(node.schema().names()):
            total += dataset_cls.ofRows(spark._jsparkSession, node).count()
    return total


def largest_partition_share(rows):
    sizes = bag(rows.select(F.spark_partition_id())).values()
    return max(sizes) / sum(sizes)
