"""Studies of stored scores: against reference SQL, and against brute force on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.operators import discrimination, isotonic, stacking, thresholds
from skyfold.plans import score_studies as ss
from skyfold.session import checkpoint_dir
from tests.compare import assert_same, spark_pdf
from tests.conftest import data_root, duck_for

CASES = [
    ("discrimination_report", ss.discrimination_report, ss.DISCRIMINATION_REPORT_SQL),
    ("honest_threshold_study", ss.honest_threshold_study, ss.HONEST_THRESHOLD_STUDY_SQL),
    ("error_segment_report", ss.error_segment_report, ss.ERROR_SEGMENT_REPORT_SQL),
]
SCORES = "PassengerId string, model string, scheme string, fold int, y_true int, proba double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(spark_pdf(job(spark, data_dir)), duck_for(data_dir).execute(sql).df(),
                ["model", "scheme", *(["dimension", "level"] if name == "error_segment_report" else [])])


def made_up_scores(n=600, folds=4, seed=1):
    """Made-up scores of three runs: coarse ties, fine values, and a run with one fold only."""
    rng = random.Random(seed)
    rows = []
    for model, places, k in (("coarse", 1, folds), ("fine", 6, folds), ("single", 2, 1)):
        for i in range(n):
            p = round(rng.random(), places)
            rows.append((f"{i:05d}", model, "s", rng.randrange(k), int(rng.random() < 0.2 + 0.6 * p), p))
    return rows


def test_discrimination_counts_all_pairs(spark):
    rows = made_up_scores(200) + [(str(i), "one class", "s", 0, 1, i / 10) for i in range(5)]
    got = {r.model: r for r in discrimination.discrimination(spark.createDataFrame(rows, SCORES)).collect()}
    for model in ("coarse", "fine", "single"):
        own = [(r[5], r[4]) for r in rows if r[1] == model]
        pos, neg = ([p for p, y in own if y == c] for c in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in pos for b in neg)
        assert got[model].auc == pytest.approx(wins / len(pos) / len(neg))
        precision, before = 0.0, 0
        for t in sorted({p for p, _ in own}, reverse=True):
            hits = sum(p >= t for p in pos)
            precision += (hits - before) / len(pos) * hits / sum(p >= t for p, _ in own)
            before = hits
        assert got[model].average_precision == pytest.approx(precision)
    assert got["one class"].auc is None and got["one class"].average_precision == 1.0


def isotonic_fit(x, y):
    """Least squares non-decreasing fit by its max-min formula: ``{x: value}``."""
    xs = sorted(set(x))
    w = np.array([x.count(v) for v in xs], float)
    s = np.array([sum(b for a, b in zip(x, y) if a == v) for v in xs], float)
    W, S = np.concatenate([[0], np.cumsum(w)]), np.concatenate([[0], np.cumsum(s)])
    return xs, [max(min((S[b] - S[a]) / (W[b] - W[a]) for b in range(i + 1, len(xs) + 1)) for a in range(i + 1)) for i in range(len(xs))]


def test_isotonic_recalibration_equals_the_formula(spark):
    rows = made_up_scores(160)
    got = isotonic.recalibrate(spark.createDataFrame(rows, SCORES).repartition(3))
    assert got.columns == ["PassengerId", "model", "scheme", "fold", "y_true", "proba", "calibrated"]
    got = got.collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(rows)
    for model in ("coarse", "fine"):
        for fold in range(4):
            others = [(r[5], r[4]) for r in rows if r[1] == model and r[3] != fold]
            x, value = isotonic_fit(*map(list, zip(*others)))
            own = sorted((r.proba, r.calibrated) for r in got if r.model == model and r.fold == fold)
            assert [c for _, c in own] == pytest.approx(np.interp([p for p, _ in own], x, value))
            assert all(a[1] <= b[1] for a, b in zip(own, own[1:]))
    assert all(r.calibrated is None for r in got if r.model == "single")


def test_isotonic_recalibration_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(isotonic, "ROWS_PER_RANGE", 40)
    test_isotonic_recalibration_equals_the_formula(spark)


def test_isotonic_recalibration_stores_no_row_for_each_fold(spark):
    folder = lambda: {f.getPath().toString() for f in files.listStatus(path)}
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    rows, before = made_up_scores(1000), folder()
    isotonic.recalibrate(spark.createDataFrame(rows, SCORES)).count()
    assert max(spark.read.parquet(f).count() for f in folder() - before) <= len(rows)


def test_honest_thresholds_leave_a_single_fold_open(spark):
    got = {r.model: r for r in thresholds.honest_thresholds(spark.createDataFrame(made_up_scores(), SCORES)).collect()}
    assert got["single"].fold_thresholds == [None] and got["single"].honest_acc is None and got["single"].optimism is None
    assert len(got["fine"].fold_thresholds) == 4 and got["single"].tuned_acc >= got["single"].default_acc


def test_stacked_models_are_at_their_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3)) * [1, 20, 0] + [5, 0, 2]  # the last input is constant
    y = (rng.random(900) < 1 / (1 + np.exp(-(x[:, 0] - 5 + x[:, 1] / 15)))).astype(int)
    fold = rng.integers(0, 3, 900)
    rows = spark.createDataFrame([(int(f), int(t), *map(float, r)) for f, t, r in zip(fold, y, x)], "fold int, y int, a double, b double, c double")
    fitted = stacking.fit_held_out(rows, ["a", "b", "c"], "y", "fold")
    for held, w in fitted.items():
        others = fold != held
        mean, scale = x[others].mean(axis=0), np.array([*x[others][:, :2].std(axis=0), 1.0])
        z = (x[others] - mean) / scale
        own = w[1:] * scale
        error = 1 / (1 + np.exp(-(w[0] + x[others] @ w[1:]))) - y[others]
        assert abs(error.sum()) < 1e-6 and np.abs(z.T @ error + own)[:2].max() < 1e-6 and w[3] == 0
    one_class = rows.withColumn("y", F.when(F.col("fold") == 0, F.col("y")).otherwise(1))
    assert set(stacking.fit_held_out(one_class, ["a"], "y", "fold")) == {1, 2}
    empty = stacking.stacked(rows.where("fold = 0"), ["a"], "y").select("stacked_proba").distinct().collect()
    assert [r[0] for r in empty] == [None]


def test_studies_write_their_tables(spark, small_dir, tmp_path):
    done = ss.isotonic_recalibration(spark, small_dir, out_dir=f"{tmp_path}/a")
    brier = spark.read.parquet(f"{tmp_path}/a/brier").collect()
    assert len(brier) == 9 and done.where("calibrated is null or calibrated not between 0 and 1").count() == 0
    votes = ss.stacked_vote_study(spark, small_dir, out_dir=f"{tmp_path}/b")
    written = spark.read.parquet(f"{tmp_path}/b/scores").first()
    right = votes.agg(F.avg(((F.col("stacked_proba") >= 0.5).cast("int") == F.col("y_true")).cast("int"))).first()[0]
    assert written.stacked_acc == right and 0 < written.stacked_brier < 0.25
