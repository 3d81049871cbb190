"""Studies of the passenger tables against reference SQL and plain Python."""

import os

import pytest

from skyfold.plans import passenger_studies as ps
from tests.compare import assert_same, spark_pdf
from tests.conftest import data_root, duck_for

CASES = [
    ("fill_rule_study", ps.fill_rule_study, ps.FILL_RULE_STUDY_SQL, ["column_name", "rule"]),
    ("cabin_label_correlation", ps.cabin_label_correlation, ps.CABIN_LABEL_CORRELATION_SQL, ["distance"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, key, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck_for(data_dir)
    assert_same(spark_pdf(job(spark, data_dir)), con.execute(sql).df(), key)
    con.close()


def test_value_bins_keep_equal_values_together(spark):
    xs = [0.0] * 7 + [1.0, 2.0, 2.0, 3.5, 8.0, 9.0]
    rows = [("m", f, x, float(i)) for f in ("plain", "code") for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "model string, feature string, x double, contribution double")
    got = {(r.feature, r.bin): (r.passengers, r.min_x, r.max_x, r.mean_contribution)
           for r in ps.value_bins(df.where("feature = 'plain' or x in (0, 8)"), ["model", "feature"], ["code"]).collect()}
    want = {}
    for i, x in enumerate(xs):
        want.setdefault(("plain", 10 * sum(v < x for v in xs) // len(xs)), []).append((x, i))
        if x in (0, 8):
            want.setdefault(("code", int(x)), []).append((x, i))
    assert got == {k: (len(v), min(v)[0], max(v)[0], pytest.approx(sum(i for _, i in v) / len(v))) for k, v in want.items()}


def test_dependence_covers_the_tree_features(spark, small_dir):
    rows = ps.attribution_dependence(spark, small_dir).collect()
    assert rows and len({(r.model, r.feature, r.bin) for r in rows}) == len(rows)
    assert all(r.passengers > 0 and r.min_x <= r.max_x for r in rows)
    assert len({r.feature for r in rows}) == 18
