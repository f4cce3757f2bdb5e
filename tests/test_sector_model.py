"""The sector probability's comparison of ranges, and what it trains on."""

import numpy as np
import pytest

from panelnet.operators import gaussian
from panelnet.plans import learning, sector, sector_model


def test_shares_equal_a_comparison_of_every_row():
    rng = np.random.default_rng(3)
    root = rng.normal(size=(4, 4))
    joint = gaussian.JointNormal(["sector_code", "a", "b", "c"], np.array([5.0, 0, 1, 2]), root @ root.T + np.eye(4))
    sampler = sector_model.SectorSampler(joint, ["a", "b", "c"], points=500)
    lo = rng.choice([-np.inf, -1.0, 0.5], size=(40, 3))
    hi, pick = lo + 1.5, rng.random((40, 3)) < 0.5
    hi[lo == -np.inf] = -1.0
    x = sampler.sample(4.0)[None]
    direct = ((x >= lo[:, None]) & (x <= hi[:, None]) & pick[:, None]).any(axis=2).mean(axis=1)
    np.testing.assert_array_equal(sampler.shares(4.0, pick, lo, hi), direct)


@pytest.mark.parametrize("job", [sector_model.sector_probability, sector_model.sector_model_scores])
def test_the_network_learns_from_the_windows_already_built(job, monkeypatch):
    class Reached(Exception):
        pass

    def trained(spark, data_dir, complete=None):
        assert complete == "complete"
        raise Reached

    monkeypatch.setattr(sector, "peered_reports", lambda *_: ("reports", "complete"))
    monkeypatch.setattr(sector_model.features, "scoring_base", lambda *_: ("reports", "complete"))
    monkeypatch.setattr(learning, "trained", trained)
    with pytest.raises(Reached):
        job(None, "")
