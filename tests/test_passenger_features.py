"""Passenger feature jobs against their reference SQL on the sf0.01 tables."""

import pytest

from skyfold.plans import passenger_features as pf
from tests.compare import assert_same, spark_pdf

CASES = [
    ("stack_passengers", pf.stack_passengers, pf.STACK_PASSENGERS_SQL, None),
    ("cabin_parts", pf.cabin_parts, pf.CABIN_PARTS_SQL, ["PassengerId"]),
    ("mode_imputation", pf.mode_imputation, pf.MODE_IMPUTATION_SQL, ["PassengerId"]),
    ("median_imputation", pf.median_imputation, pf.MEDIAN_IMPUTATION_SQL, ["PassengerId"]),
    ("constant_imputation", pf.constant_imputation, pf.CONSTANT_IMPUTATION_SQL, ["PassengerId"]),
    ("cryosleep_rule_imputation", pf.cryosleep_rule_imputation, pf.CRYOSLEEP_RULE_IMPUTATION_SQL, ["PassengerId"]),
    ("spend_zero_flags", pf.spend_zero_flags, pf.SPEND_ZERO_FLAGS_SQL, ["PassengerId"]),
    ("spend_totals", pf.spend_totals, pf.SPEND_TOTALS_SQL, ["PassengerId"]),
    ("age_and_region_buckets", pf.age_and_region_buckets, pf.AGE_AND_REGION_BUCKETS_SQL, ["PassengerId"]),
    ("linear_spend_transforms", pf.linear_spend_transforms, pf.LINEAR_SPEND_TRANSFORMS_SQL, ["PassengerId"]),
    ("family_size", pf.family_size, pf.FAMILY_SIZE_SQL, ["PassengerId"]),
    ("fold_group_key", pf.fold_group_key, pf.FOLD_GROUP_KEY_SQL, ["PassengerId"]),
    ("deck_side_codes", pf.deck_side_codes, pf.DECK_SIDE_CODES_SQL, ["PassengerId"]),
    ("category_codes", pf.category_codes, pf.CATEGORY_CODES_SQL, ["PassengerId"]),
    ("standardize_cabin_coordinates", pf.standardize_cabin_coordinates, pf.STANDARDIZE_CABIN_COORDINATES_SQL,
     ["PassengerId"]),
    ("deck_planet_group_stats", pf.deck_planet_group_stats, pf.DECK_PLANET_GROUP_STATS_SQL, ["PassengerId"]),
    ("feature_audit", pf.feature_audit, pf.FEATURE_AUDIT_SQL, ["table_name", "column_name"]),
    ("passenger_shift_report", pf.passenger_shift_report, pf.PASSENGER_SHIFT_REPORT_SQL, ["column_name"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql, key):
    actual = spark_pdf(job(spark, sf_dir))
    expected = duck.execute(sql).df()
    assert_same(actual, expected, key)
