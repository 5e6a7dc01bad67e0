"""Jobs over the labelled incident file, compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from streamfit.plans import labelled as L
from tests.conftest import assert_same_rows, duck

CASES = [
    (L.ingest_labelled_incidents, L.INGEST_LABELLED_INCIDENTS_SQL, 1),
    (L.encode_category, L.ENCODE_CATEGORY_SQL, 1),
    (L.encode_district, L.ENCODE_DISTRICT_SQL, 1),
    (L.class_distribution, L.CLASS_DISTRIBUTION_SQL, 1),
    (L.coordinate_bounds, L.COORDINATE_BOUNDS_SQL, None),
    (L.scale_coordinates, L.SCALE_COORDINATES_SQL, 1),
    (L.date_parts, L.DATE_PARTS_SQL, 1),
    (L.featurize_labelled, L.FEATURIZE_LABELLED_SQL, 1),
    (L.hash_features, L.HASH_FEATURES_SQL, 2),
    (L.feature_label_correlation, L.FEATURE_LABEL_CORRELATION_SQL, 1),
    (L.holdout_split, L.HOLDOUT_SPLIT_SQL, 1),
    (L.naive_bayes_fit, L.NAIVE_BAYES_FIT_SQL, 1),
    (L.naive_bayes_holdout_predictions, L.NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL, 1),
    (L.confusion_matrix, L.CONFUSION_MATRIX_SQL, 2),
    (L.holdout_accuracy, L.HOLDOUT_ACCURACY_SQL, None),
    (L.classification_report, L.CLASSIFICATION_REPORT_SQL, 1),
    (L.first_incident_per_class, L.FIRST_INCIDENT_PER_CLASS_SQL, None),
    (L.seed_rows_from_examples, L.SEED_ROWS_FROM_EXAMPLES_SQL, 1),
]


@pytest.mark.parametrize("job,sql,key_len", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql, key_len):
    got = job(spark, small_dir).collect()
    assert_same_rows(got, duck(sql, small_dir), key_len)


def test_first_incident_order_is_by_label(spark, small_dir):
    labels = [r["label"] for r in L.first_incident_per_class(spark, small_dir).collect()]
    assert labels == sorted(labels) and len(labels) <= 39


def test_seed_lists_are_aligned(spark, small_dir):
    row = L.seed_columns_as_lists(spark, small_dir).first()
    examples = L.first_incident_per_class(spark, small_dir).collect()
    assert row["label"] == [r["label"] for r in examples]
    assert row["s0"] == [r["s0"] for r in examples]
    assert len({len(row[c]) for c in row.asDict()}) == 1


def test_shares_sum_to_one(spark, small_dir):
    total = sum(r["share"] for r in L.class_distribution(spark, small_dir).collect())
    assert abs(total - 1.0) < 1e-9
