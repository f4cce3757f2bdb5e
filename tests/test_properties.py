"""Properties that must hold for any input."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelnet.functions import normal_np as nn
from panelnet.operators import regions, structure
from panelnet.operators.gaussian import JointNormal

NAMES = [f"v{i}" for i in range(6)]


def acyclic(arcs):
    idx = {n: i for i, n in enumerate(NAMES)}
    adj = np.zeros((len(NAMES), len(NAMES)), bool)
    for s, d in arcs:
        adj[idx[s], idx[d]] = True
    return structure.is_acyclic(adj)


@settings(max_examples=25, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    required=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=3),
    forbidden=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=8),
    algorithm=st.sampled_from(["hc", "tabu"]),
)
def test_score_search_laws(seed, required, forbidden, algorithm):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    c = x - x.mean(axis=0)
    # Required arcs only from lower to higher index, so they cannot form a cycle.
    req = sorted({(NAMES[a], NAMES[b]) for a, b in required if a < b})
    forb = sorted({(NAMES[a], NAMES[b]) for a, b in forbidden if a != b} - set(req))
    arcs = structure.learn(algorithm, 300, c.T @ c, NAMES, req, forb)
    assert acyclic(arcs)
    assert set(req) <= set(arcs)
    assert not set(forb) & set(arcs)


@settings(max_examples=30, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    value=st.floats(-5, 5),
    width=st.floats(0.0, 2.0),
)
def test_tails_sum_to_one(seed, value, width):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(3, 3))
    j = JointNormal(["a", "b", "t"], rng.normal(size=3), a @ a.T + 0.1 * np.eye(3))
    lo = np.array([[value - width, value]])
    hi = np.array([[value + width, value]])
    elo = np.array([[[-np.inf, 0.3]]])
    ehi = np.array([[[0.3, np.inf]]])
    p = regions.conditional(j, ["t"], elo, ehi, ["a", "b"], lo, hi)[0, 0]
    if not np.isnan(p).any():
        assert abs(p.sum() - 1.0) < 1e-9


@settings(max_examples=50, deadline=None)
@given(st.floats(1e-12, 1 - 1e-12))
def test_quantile_inverts_cdf(p):
    z = nn.ppf(np.array(p))
    assert abs(nn.cdf(z) - p) <= 1e-7 * min(p, 1 - p) + 1e-15
