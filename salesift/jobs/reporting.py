"""Jobs that expose the reports to SQL users as temporary views or persistent catalog views."""

import re

from pyspark.sql import DataFrame

from salesift.plans.report_views import LINES_VIEW, build_report_statements
from salesift.plans.reports import build_standard_reports
from salesift.schemas import LINES
from salesift.sources.files import Location
from salesift.sources.store import Store, Version

_STORE_PROPERTY = "salesift.store"


def register_reports(lines: DataFrame) -> dict[str, DataFrame]:
    """Create or replace the seven reports as temporary views, and return them."""
    reports = build_standard_reports(lines)
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    return reports


def publish_report_schema(store: Store, schema: str = "reports") -> list[str]:
    """Create the seven reports as catalog views over the store's lines, and return their names.

    The views persist as long as the catalog does. They all read from one base view,
    ``published_lines``, which every later cleanup of the store repoints, so they update together.
    Existing views with these names are replaced; other objects in the schema are left untouched.
    """
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(f"{schema!r} is not a plain schema name")
    version = store.current()
    statements = build_report_statements(f"`{schema}`")
    store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    _redirect_lines_view(version, schema)
    for name, statement in statements.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {statement}")
    if not (marker_file := _get_schema_registry(store) / schema).exists():
        marker_file.write_text("")
    return list(statements)


def redirect_report_schemas(version: Version) -> None:
    """Point registered schemas at this version, skipping any that no longer use its store."""
    spark = version.store.spark
    root = version.store.root.qualified
    for schema in _get_schema_registry(version.store).names():
        view = f"`{schema}`.{LINES_VIEW}"
        if spark.catalog.tableExists(view):
            properties = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
            if properties.get(_STORE_PROPERTY) == root:
                _redirect_lines_view(version, schema)


def _get_schema_registry(store: Store) -> Location:
    return store.root / "schemas"


def _redirect_lines_view(version: Version, schema: str) -> None:
    if version["lines"].isEmpty():
        null_columns = (
            f"NULL::{field.dataType.simpleString()} AS {field.name}" for field in LINES
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    else:
        escaped_paths = (path.replace("`", "``") for path in version.paths("lines"))
        columns = ", ".join(LINES.names)
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}`" for path in escaped_paths
        )
    root = re.sub(r"['\\]", r"\\\g<0>", version.store.root.qualified)
    version.store.spark.sql(
        f"CREATE OR REPLACE VIEW `{schema}`.{LINES_VIEW} "
        f"TBLPROPERTIES ('{_STORE_PROPERTY}' = '{root}') AS {query}"
    )
