"""Interval-evidence probabilities against brute-force sampling and closed forms."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from panelnet.functions import normal_np as nn
from panelnet.operators import regions
from panelnet.operators.gaussian import JointNormal, NodeFit, joint


def law():
    rng = np.random.default_rng(11)
    a = rng.normal(size=(3, 3))
    return JointNormal(["a", "b", "t"], np.array([1.0, -2.0, 0.5]), a @ a.T + np.eye(3))


def test_normal_functions():
    nd = NormalDist()
    for p in (1e-12, 1e-6, 0.01, 0.3, 0.5, 0.9, 1 - 1e-9):
        assert abs(nn.ppf(np.array(p)) - nd.inv_cdf(p)) < 1e-6
    def tail(z):
        return 0.5 * math.erfc(z / math.sqrt(2.0))

    for z in (-8.0, -3.0, 0.0, 2.0, 5.0, 12.0):
        assert abs(nn.sf(np.array(z)) / tail(z) - 1) < 1e-6
    assert abs(nn.box(np.array(8.0), np.array(8.5)) / (tail(8.0) - tail(8.5)) - 1) < 1e-5


@pytest.mark.parametrize("mode", ["all", "any"])
def test_against_sampling(mode):
    j = law()
    rng = np.random.default_rng(2)
    draws = rng.multivariate_normal(j.mean, j.cov, size=2_000_000)
    lo = np.array([[0.0, -3.0], [0.5, np.nan], [-1.0, -4.0]])
    hi = np.array([[2.0, -1.0], [0.6, np.nan], [np.inf, -2.5]])
    elo = np.array([[[0.0]], [[-1.0]], [[0.2]]])
    ehi = np.array([[[1.0]], [[np.inf]], [[3.0]]])
    got = regions.conditional(j, ["t"], elo, ehi, ["a", "b"], lo, hi, mode)[:, 0, 0]
    for r in range(3):
        masks = [(draws[:, k] >= lo[r, k]) & (draws[:, k] <= hi[r, k]) for k in range(2) if not np.isnan(lo[r, k])]
        m = np.logical_and.reduce(masks) if mode == "all" else np.logical_or.reduce(masks)
        event = (draws[:, 2] >= elo[r, 0, 0]) & (draws[:, 2] <= ehi[r, 0, 0])
        assert abs(got[r] - (event & m).sum() / m.sum()) < 0.005


def test_point_evidence_is_exact_conditioning():
    j = law()
    lo = hi = np.array([[0.3, -1.0]])
    got = regions.conditional(j, ["t"], np.array([[[-np.inf]]]), np.array([[[0.7]]]), ["a", "b"], lo, hi)[0, 0, 0]
    a, b, var = j.condition("t", ["a", "b"])
    want = NormalDist(a + b @ np.array([0.3, -1.0]), var ** 0.5).cdf(0.7)
    assert abs(got - want) < 1e-6


def test_union_ignores_zero_width_bands_and_missing_values():
    j = law()
    elo, ehi = np.array([[[-np.inf]]]), np.array([[[0.0]]])
    unconditioned = NormalDist(j.mean[2], j.cov[2, 2] ** 0.5).cdf(0.0)
    lo = np.array([[np.nan, np.nan], [np.nan, 1.0], [0.0, 1.0]])
    hi = np.array([[np.nan, np.nan], [np.nan, 1.0], [0.5, 1.0]])
    got = regions.conditional(j, ["t"], np.repeat(elo, 3, 0), np.repeat(ehi, 3, 0), ["a", "b"], lo, hi, "any")[:, 0, 0]
    only_a = regions.conditional(j, ["t"], elo, ehi, ["a"], lo[2:, :1], hi[2:, :1])[0, 0, 0]
    # No evidence: no conditioning.  Only a zero-width band: an empty union.  A zero-width
    # band next to a real one adds nothing to it.
    assert abs(got[0] - unconditioned) < 1e-6 and np.isnan(got[1]) and abs(got[2] - only_a) < 1e-6


def test_far_tail_evidence_keeps_its_accuracy():
    # t = x + noise, evidence x in a narrow band 9 sd out: the answer is the point answer.
    fits = {"x": NodeFit("x", [], 0.0, np.zeros(0), 1.0, 0.0), "t": NodeFit("t", ["x"], 0.0, np.array([1.0]), 0.1, 0.0)}
    j = joint(fits)
    lo, hi = np.array([[9.0]]), np.array([[9.0001]])
    got = regions.conditional(j, ["t"], np.array([[[8.9]]]), np.array([[[9.1]]]), ["x"], lo, hi)[0, 0, 0]
    want = NormalDist(9.00005, 0.1).cdf(9.1) - NormalDist(9.00005, 0.1).cdf(8.9)
    assert abs(got - want) < 1e-3


def test_correlated_far_tail_boxes_converge():
    # Two strongly correlated evidence nodes, both about 12 sd out, and a target that
    # depends sharply on them: the answer must not depend on the lattice size.
    cov = np.array([[1.0, 0.8, 0.9], [0.8, 1.0, 0.85], [0.9, 0.85, 1.0]])
    j = JointNormal(["a", "b", "t"], np.zeros(3), cov)
    lo, hi = np.array([[11.0, 12.5]]), np.array([[11.6, 13.3]])
    elo, ehi = np.array([[[11.5]]]), np.array([[[12.5]]])
    coarse = regions.conditional(j, ["t"], elo, ehi, ["a", "b"], lo, hi, points=2048)[0, 0, 0]
    fine = regions.conditional(j, ["t"], elo, ehi, ["a", "b"], lo, hi, points=32768)[0, 0, 0]
    assert 0.0 < fine < 1.0 and abs(coarse - fine) < 0.005


def test_few_points_equal_a_fine_lattice(monkeypatch):
    """Bands of 5 % around values in all places, and events that depend on them weakly or sharply."""
    rng = np.random.default_rng(8)
    for noise in (1.0, 0.2, 0.05):
        a = rng.normal(size=(6, 6))
        cov = a @ a.T + noise * np.eye(6)
        j = JointNormal(list("abcdst"), rng.normal(size=6) * 3, cov)
        x = rng.multivariate_normal(j.mean, cov, size=60) * rng.choice([1, 2], size=(60, 1))
        args = [*(b[:, :, None] for b in regions.relative_band(x[:, 4:])), list("abcd"), *regions.relative_band(x[:, :4])]
        got = regions.conditional(j, ["s", "t"], *args)
        with monkeypatch.context() as m:
            m.setattr(regions, "WIDEST", (-1.0,) * 5)  # no grid: all on the lattice
            want = regions.conditional(j, ["s", "t"], *args, points=32768)
        assert np.nanmax(np.abs(got - want)) < 0.004 and (np.isnan(got) == np.isnan(want)).all()
