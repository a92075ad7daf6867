"""Run every query that has reference SQL on four input datasets and check its physical plans."""

import re

import pytest

from salesift.queries import expected
from salesift.queries.catalog import QUERIES
from tests.support import physical_plan, recording, run_concurrently

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if expected.has_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "skewed", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def runs(request, kind, spark, cluster_like, input_folders):
    """Run the queries selected for this dataset and return their results and physical plans."""
    session = cluster_like if kind == "skewed" else spark
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def run_query(name):
        result_df = QUERIES[name](session, input_folders[kind])
        plans.append(physical_plan(result_df))
        return result_df.toArrow()

    query_names = [
        case["name"] for case in cases if case["kind"] == kind and "name" in case
    ]
    with recording() as plans:
        return run_concurrently(run_query, query_names), plans


def test_query_plans_have_no_cross_joins_or_python_udfs(runs):
    _, plans = runs
    forbidden_operators = re.compile("CartesianProduct|NestedLoop|EvalPython|InPandas")
    assert [plan for plan in plans if forbidden_operators.search(plan)] == []
