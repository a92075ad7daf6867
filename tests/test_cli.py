"""End-to-end CLI tests, from file ingestion to SQL query results."""

import pyarrow.parquet as pq
import pytest

from salesift import schemas
from salesift.cli import main
from salesift.plans.ingest import HEADER
from salesift.queries.catalog import QUERIES
from tests.support import PRODUCTS, make_arrow_table, make_message, raw_row, read_rows


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns output without spaces."""

    def run(command_line, *extra_args, status=0):
        args = [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
        assert main([*args, *extra_args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).replace(" ", "")

    return run


def test_csv_ingestion_reports_and_corrections_end_to_end(command, tmp_path):
    rows = [raw_row(1), raw_row(2, quantity="0")]
    records = [",".join(row[name] for name in schemas.TEXT_COLUMNS) for row in rows]
    (tmp_path / "branch.csv").write_text(
        "\r\n".join([HEADER, *records, "2 rows in all"])
    )
    (tmp_path / "m.csv").write_text(
        "sku,product_name,category,list_price\nSKU-1,Kettle,Kitchen,10"
    )
    post_cutoff_message = make_message(
        1, 2, quantity="3", order_date="2025-03-06 08:00:00"
    )
    pq.write_table(
        make_arrow_table([post_cutoff_message], schemas.FEED), tmp_path / "feed"
    )
    inputs = "--export @/raw --master @/m.csv --as-of 2025-03-05"
    revenue_sql = "SELECT revenue FROM country_sales"

    assert "2records,1malformed" in command("ingest --files @/branch* --store @/raw")
    assert "notpositive|1|50.00|" in command(f"audit {inputs}")
    assert command(f"run {inputs} --output @/out --by-month").count("PASS") == 11
    assert "|20.00|" in command("sql --store @/out/clean", revenue_sql)

    assert "|cleanrows|1|" in command(f"clean {inputs} --store @/strict --strict")
    assert "sales.country_sales" in command(
        "publish-reports --store @/strict --schema sales"
    )
    command(
        "sql --store @/strict --save @/saved", "SELECT revenue FROM sales.country_sales"
    )
    assert pq.read_table(tmp_path / "saved").to_pylist() == [{"revenue": 20}]

    assert "|rejectedrows|1|" in command(f"start {inputs} --store @/live")
    assert "|rejectedrows|0|" in command(
        "stream --feed @/feed --master @/m.csv --store @/live"
    )
    assert "|50.00|" in command("sql --store @/live", revenue_sql)
    assert "|cleanrows|1|" in command(
        "deliver --feed @/feed --store @/live --as-of 2025-03-05"
    )

    pq.write_table(
        make_arrow_table(PRODUCTS[1:], schemas.MASTER), tmp_path / "without_kettle"
    )
    assert "|cleanrows|0|" in command(
        "replace-master --master @/without_kettle --store @/live"
    )
    assert "/live/data/master-" in command("unused --store @/live --keep 1")
    assert "|rawrows|4|" in command("append --files @/branch* --store @/live")


def test_queries_are_listed_and_run_by_name(command, capsys, input_folders):
    with pytest.raises(SystemExit):
        main(["--list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert "|country|pl|Poland|" in command(
        "query value_mappings --data", input_folders["awkward"]
    )


def test_query_saves_all_rows(command, input_folders, tmp_path):
    command("query parse_amounts --save @/amounts --data", input_folders["sample"])
    rows = read_rows(input_folders["sample"], "sales_export")
    assert len(pq.read_table(tmp_path / "amounts")) == len(rows) > 50


def test_missing_store_is_reported_without_a_traceback(command):
    assert "nothinghasbeenpublished" in command(
        "move-cut-off --store @/absent", status=1
    )
