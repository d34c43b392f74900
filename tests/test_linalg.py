"""The distributed truncated SVD against NumPy on a small binary matrix built here."""

from __future__ import annotations

import numpy as np

from fraudlens.operators import linalg


def test_truncated_svd_matches_numpy(spark):
    rng = np.random.default_rng(7)
    # Three planted communities of 20 rows, each mostly linked to its own 8 columns, with
    # sparse noise and one column shared by every row, like a hub merchant.
    group = np.repeat(np.arange(3), 20)
    home = np.repeat(np.arange(3), 8)
    dense = np.where(group[:, None] == home[None, :], 0.8, 0.05)
    a = (rng.random((60, 24)) < dense).astype(float)
    a = np.hstack([a, np.ones((60, 1))])
    positions = [(int(r), int(c)) for r, c in zip(*np.nonzero(a))]
    entries = spark.createDataFrame(positions, "r long, c long")
    k = 3
    s, rows = linalg.truncated_svd(entries, k)
    u, want_s, vt = np.linalg.svd(a, full_matrices=False)
    np.testing.assert_allclose(s, want_s[:k], rtol=1e-9)
    got = dict((r["id"], r["v"]) for r in rows.collect())
    got = np.vstack([got[i] for i in range(a.shape[0])])
    for j in range(k):
        sign = 1.0 if vt[j, np.argmax(np.abs(vt[j]))] >= 0 else -1.0
        np.testing.assert_allclose(got[:, j], sign * u[:, j] * want_s[j], atol=1e-6)


def test_values_close_to_the_next_ones_are_told_apart(spark):
    # Forty pairs of columns with slightly more rows from one to the next, so that neighbouring singular
    # values differ by about one in a hundred; each row also has a column of its own. Two groups are equal.
    sizes = [30 + j for j in range(40)] + [69]
    positions, r = [], 0
    for j, size in enumerate(sizes):
        for _ in range(size):
            positions += [(r, 2 * j), (r, 2 * j + 1), (r, 1000 + r)]
            r += 1
    k = 5
    s, rows = linalg.truncated_svd(spark.createDataFrame(positions, "r long, c long"), k)
    want = np.sqrt([2 * n + 1 for n in sorted(sizes, reverse=True)[:k]])
    np.testing.assert_allclose(s, want, rtol=1e-10)
    got = dict((x["id"], x["v"]) for x in rows.collect())
    got = np.array([got[i] for i in range(r)])
    np.testing.assert_allclose(got.T @ got, np.diag(want ** 2), atol=1e-6)
