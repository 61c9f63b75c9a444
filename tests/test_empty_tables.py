"""Tests that queries with no SQL equivalent return no rows or empty metrics for empty tables."""

import pytest

from tests.support import collect_tuples
from transfer_atlas.models.forecast import FEATURES
from transfer_atlas.queries import discover_queries, sql

QUERIES = discover_queries()
EMPTY_HEADLINE = (0, 0, 0, None, None, 0)
EMPTY_SUMMARY = (0, 0, None, None, None, 0, None, None, None, None, 0)
# Queries not listed here are expected to return no rows.
EXPECTED_RECORDS = {
    "anomaly_metrics": [("isolation_forest", 0, 0, None)],
    "cluster_metrics": [("kmeans", None, None, [])],
    "forecast_feature_importance": [
        (feature, None, None) for feature in sorted(FEATURES)
    ],
    "forecast_metrics": [("random_forest_regressor", None, None, None, 0)],
    "full_refresh": [EMPTY_SUMMARY],
    "models_from_saved_tables": [
        ("anomaly_detection", "isolation_forest", 0, 0, None),
        ("clustering", "kmeans", 0, 0, None),
        ("regression", "random_forest_regressor", 0, 0, None),
    ],
    "rebuild_missing_outputs": [
        (1, True, *EMPTY_HEADLINE),
        (2, False, *EMPTY_HEADLINE),
    ],
    "republish_after_revisions": [
        (stage, *EMPTY_SUMMARY, 0, None, 0, None, 0) for stage in ("after", "before")
    ],
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(sql.names())))
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert collect_tuples(QUERIES[name](spark, empty_dir)) == EXPECTED_RECORDS.get(
        name, []
    )
