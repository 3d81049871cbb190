"""Fold assignment, sampling and target encoding."""

import pytest


def test_parties_join_long_chains(spark):
    from skyfold.operators.parties import parties
    rows = [(f"{i:03d}", f"g{i // 2}", f"c{(i + 1) // 2}" if i < 90 else None, None) for i in range(100)]
    got = parties(spark.createDataFrame(rows, "PassengerId string, key string, a string, b string"), "key", ["a", "b"]).collect()
    assert {r.party_size for r in got if r.PassengerId < "090"} == {90}
    assert {(r.party_id, r.party_size) for r in got if r.PassengerId >= "090"} == {(f"{i:03d}", 2) for i in range(90, 100, 2)}
