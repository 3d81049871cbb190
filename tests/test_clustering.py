"""Density clustering against an all-pairs implementation."""

import random

import numpy as np
import pytest

from skyfold.operators import cluster_levels
from skyfold.operators.cluster import density_clusters, reach_offsets
from tests.brute import dbscan


def _run(spark, rows, eps, min_samples):
    df = spark.createDataFrame(rows, "PassengerId string, x double, y double, z double")
    out = density_clusters(df, ["x", "y", "z"], eps=eps, min_samples=min_samples)
    return {r["PassengerId"]: r["Topology_Cluster"] for r in out.collect()}


def test_reach_offsets_cover_half_the_neighbourhood():
    offs = reach_offsets(3)
    assert len(offs) == 62
    assert all(tuple(-v for v in o) not in offs for o in offs)


def test_edge_cases(spark):
    rows = [
        ("a", 0.0, 0.0, 0.0), ("b", 0.0, 0.0, 0.0),          # duplicates: a core pair
        ("c", 10.0, 0.0, 0.0),                               # isolated point: noise
        ("d", 20.0, 0.0, 0.0), ("e", 20.5, 0.0, 0.0),        # a pair exactly eps apart
        ("f", 30.0, 0.0, 0.0), ("g", 30.4, 0.0, 0.0), ("h", 30.8, 0.0, 0.0),
        ("i", 31.2, 0.0, 0.0), ("j", 31.6, 0.0, 0.0),        # a chain across several cells
    ]
    got = _run(spark, rows, eps=0.5, min_samples=2)
    expected = dbscan([r[0] for r in rows], [r[1:] for r in rows], 0.5, 2)
    assert got == expected
    assert got["c"] == -1 and got["a"] == got["b"] == 0 and got["d"] == got["e"]


@pytest.mark.parametrize("min_samples", [2, 3])
def test_random_points_match_all_pairs(spark, min_samples):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        cx = rng.choice([0.0, 3.0, 6.0])
        rows.append((f"p{i:04d}", cx + rng.random() * 2, float(rng.randint(0, 3)), rng.random() * 0.5))
    rows += [("dup1", 1.0, 1.0, 0.1), ("dup2", 1.0, 1.0, 0.1)]
    got = _run(spark, rows, eps=0.35, min_samples=min_samples)
    expected = dbscan([r[0] for r in rows], [r[1:] for r in rows], 0.35, min_samples)
    if min_samples == 2:
        assert got == expected
    else:
        core_mismatch = [k for k in got if (got[k] == -1) != (expected[k] == -1)]
        assert not core_mismatch


def test_hot_cell_split_by_salt(spark):
    rng = random.Random(3)
    rows = [(f"q{i:04d}", rng.random() * 0.1, rng.random() * 0.1, 0.0) for i in range(300)]
    rows += [(f"r{i:03d}", 0.5 + 0.3 * i, 0.0, 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "PassengerId string, x double, y double, z double")
    out = density_clusters(df, ["x", "y", "z"], eps=0.35, min_samples=2, max_sites_per_task=16)
    got = {r["PassengerId"]: r["Topology_Cluster"] for r in out.collect()}
    assert got == dbscan([r[0] for r in rows], [r[1:] for r in rows], 0.35, 2)


def test_levels_equal_all_pairs_clusters_at_every_radius(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(0, 0.4, (60, 3)), rng.uniform(-4, 4, (90, 3)), np.repeat([[9.0, 9.0, 9.0]], 3, axis=0)])
    ids = [f"p{i:03d}" for i in range(len(x))]
    points = spark.createDataFrame([(i, *map(float, r)) for i, r in zip(ids, x)], "PassengerId string, a double, b double, c double")
    radii = [0.3, 0.55, 0.8, 1.3]
    members, levels = cluster_levels.density_levels(points, ["a", "b", "c"], radii)
    found = members.join(levels, "cell").collect()
    assert len(found) == len(ids) * len(radii)
    for eps in radii:
        got = {r.PassengerId: None if r.noise else r.component for r in found if r.eps == eps}
        want = dbscan(ids, x, eps, 2)
        first = {}
        for i in ids:
            first.setdefault(want[i], i)
        assert got == {i: None if want[i] == -1 else first[want[i]] for i in ids}


def test_tasks_do_not_hold_more_of_their_neighbourhood_when_it_has_more_sites(spark, monkeypatch):
    from skyfold.operators import cluster
    sizes = spark.sparkContext.accumulator(0)
    whole = cluster.touch

    def counted(a, b, eps2):
        sizes.add(len(a) + len(b))
        return whole(a, b, eps2)

    monkeypatch.setattr(cluster, "touch", counted)
    compared = []
    for n in (2_000, 20_000):
        before = sizes.value
        got = _run(spark, [(f"p{i:05d}", i * 8.0 / n, 0.0, 0.0) for i in range(n)], 0.5, 2)
        assert set(got.values()) == {0} and len(got) == n
        compared.append(sizes.value - before)
    assert compared[1] < 2 * compared[0]
