"""Brute-force reference implementations used by the tests (small inputs only)."""

from __future__ import annotations

import numpy as np


def dbscan(ids, points, eps, min_samples):
    """Plain all-pairs DBSCAN with clusters numbered by their smallest id."""
    ids = list(ids)
    x = np.asarray(points, dtype=float)
    n = len(ids)
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    nb = d2 <= eps * eps
    core = nb.sum(axis=1) >= min_samples
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        if not core[i]:
            continue
        for j in np.nonzero(nb[i] & core)[0]:
            ri, rj = find(i), find(int(j))
            if ri != rj:
                parent[max(ri, rj)] = min(ri, rj)
    comp = {}
    for i in range(n):
        if core[i]:
            comp.setdefault(find(i), []).append(i)
    first = {r: min(ids[i] for i in members) for r, members in comp.items()}
    order = {r: k for k, r in enumerate(sorted(first, key=lambda r: first[r]))}
    label = [-1] * n
    for i in range(n):
        if core[i]:
            label[i] = order[find(i)]
    for i in range(n):
        if not core[i]:
            cands = [label[j] for j in np.nonzero(nb[i] & core)[0]]
            if cands:
                label[i] = min(cands)
    return dict(zip(ids, label))
