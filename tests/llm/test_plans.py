"""Check the physical plans of the corpus queries for operators that are costly at scale."""

import re

import pytest

from salesift.llm import queries
from tests.support import physical_plan, recording


@pytest.fixture
def plans_of(cluster_like, data_root):
    def capture_plans(query):
        with recording() as plans:
            plans.append(physical_plan(query(cluster_like, str(data_root / "sf0.001"))))
        return plans

    return capture_plans


@pytest.mark.parametrize("query", [queries.document_shards, queries.url_verdicts])
def test_sharding_and_url_rules_avoid_python_udfs_and_cross_joins(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.page_texts,
        queries.language_model_scores,
    ],
)
def test_small_model_inference_has_no_shuffle_and_one_python_eval(plans_of, query):
    final_plan = plans_of(query)[-1]
    assert "Exchange" not in final_plan and final_plan.count("ArrowEvalPython") == 1
