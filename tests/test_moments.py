"""Moments of resampled rows against each resample taken by itself."""

import numpy as np

from panelnet.operators import moments


def test_replicates_equal_rows_repeated_by_their_weights():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1300, 4)) * [1, 10, 1e3, 1e6] + [0, 5, 1e5, 1e9]
    w = moments.poisson_weights(rng.integers(0, 2**62, len(x)), 6)
    w[:, 5] = 0
    parts = [moments._replicated(x[k], w[k]) for k in (slice(0, 700), slice(700, None))]
    n, mean, m2 = moments._merge_replicated(moments._merge_replicated(None, parts[0]), parts[1])
    assert n[5] == 0
    for r in range(5):
        rows = np.repeat(x, w[:, r].astype(int), axis=0)
        c = rows - rows.mean(axis=0)
        assert n[r] == len(rows)
        np.testing.assert_allclose(mean[r], rows.mean(axis=0), rtol=1e-12, atol=1e-12)
        scale = np.sqrt(np.outer((c**2).sum(axis=0), (c**2).sum(axis=0)))
        np.testing.assert_allclose(m2[r] / scale, c.T @ c / scale, atol=1e-10)
