"""The numeric steps of the probability jobs against plain calculations."""

import math

import numpy as np
import pytest

from panelnet.functions import normal_np as nn
from panelnet.operators import gaussian, regions


def test_one_sided_events_take_one_tail_each(monkeypatch):
    mean, v = np.linspace(-3, 3, 50)[:, None] * np.ones(8), np.linspace(-2, 4, 50)[:, None]
    ends = np.full_like(v, np.inf)
    expected = nn.box((v - mean) / 2, np.inf), nn.box(-np.inf, (v - mean) / 2)
    calls, erfc = [], nn.erfc
    monkeypatch.setattr(nn, "erfc", lambda x: calls.append(1) or erfc(x))
    found = regions._event_prob(mean, 2.0, v, ends), regions._event_prob(mean, 2.0, -ends, v)
    np.testing.assert_allclose(found, expected, atol=1e-14)
    assert len(calls) == 2


def test_evidence_at_most_its_value_matches_draws():
    joint = gaussian.JointNormal(["a", "b", "t"], np.array([1.0, 2.0, 3.0]), np.array([[4.0, 0, 2], [0, 9, 3], [2, 3, 6]]))
    x = np.random.default_rng(7).multivariate_normal(joint.mean, joint.cov, 400_000)
    evidence, infinite = np.array([[1.5, 1.0]]), np.full((1, 2), -np.inf)
    found = regions.conditional(joint, ["t"], np.array([[[-np.inf]]]), np.array([[[2.0]]]), ["a", "b"], infinite, evidence, points=256)
    given = x[(x[:, 0] <= 1.5) & (x[:, 1] <= 1.0)]
    assert found[0, 0, 0] == pytest.approx((given[:, 2] <= 2.0).mean(), abs=0.006)


def test_exact_upper_tail():
    z = np.array([-40.0, -8.0, -1.5, 0.0, 0.3, 3.0, 7.0, 7.2, 20.0, 40.0])
    expected = [0.5 * math.erfc(v / math.sqrt(2)) for v in z]
    assert np.allclose(nn.upper_tail(z), expected, rtol=1e-6, atol=1e-15)
