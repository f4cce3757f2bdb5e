"""Linear-Gaussian network parameters and the joint normal law they imply.

Each node is ``X_j = c_j + sum_k W_jk X_k + N(0, sigma_j^2)`` over its parents.
Fitting needs only the moments of the table: for parents ``P``,
``beta = M_PP^-1 M_Pj`` on centred cross-products, ``RSS = M_jj - M_jP beta``
and ``sigma^2 = RSS / (n - |P| - 1)``.  The joint law has
``mu = (I - W)^-1 c`` and ``Sigma = (I - W)^-1 diag(sigma^2) (I - W)^-T``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .moments import Moments

PARAMETER_SCHEMA = "node STRING, term STRING, value DOUBLE"
INTERCEPT, SIGMA = "intercept", "sigma"


@dataclass
class NodeFit:
    node: str
    parents: list[str]
    intercept: float
    slopes: np.ndarray
    sigma: float
    rss: float


def regress(m: Moments, node: str, parents: list[str]) -> NodeFit:
    """Least squares of ``node`` on ``parents`` with an intercept."""
    j = m.index([node])[0]
    idx = m.index(parents)
    if idx:
        a = m.m2[np.ix_(idx, idx)]
        b = m.m2[idx, j]
        beta = np.linalg.solve(a, b)
        rss = float(m.m2[j, j] - b @ beta)
    else:
        beta = np.zeros(0)
        rss = float(m.m2[j, j])
    intercept = float(m.mean[j] - (beta @ m.mean[idx] if idx else 0.0))
    dof = m.n - len(idx) - 1.0
    sigma = float(np.sqrt(max(rss, 0.0) / dof)) if dof > 0 else float("nan")
    return NodeFit(node, list(parents), intercept, beta, sigma, rss)


def parents_of(nodes: list[str], arcs: list[tuple[str, str]]) -> dict[str, list[str]]:
    par = {n: [] for n in nodes}
    for s, d in arcs:
        if d in par and s not in par[d]:
            par[d].append(s)
    return {n: sorted(p) for n, p in par.items()}


def fit_graph(m: Moments, nodes: list[str], arcs: list[tuple[str, str]]) -> dict[str, NodeFit]:
    return {n: regress(m, n, ps) for n, ps in parents_of(nodes, arcs).items()}


def parameter_rows(fits: dict[str, NodeFit]) -> list[tuple[str, str, float]]:
    rows = []
    for n, f in fits.items():
        rows.append((n, INTERCEPT, float(f.intercept)))
        rows.append((n, SIGMA, float(f.sigma)))
        rows += [(n, p, float(b)) for p, b in zip(f.parents, f.slopes)]
    return rows


def fits_from_rows(rows) -> dict[str, NodeFit]:
    """Rebuild node fits from ``(node, term, value)`` rows (a stored model)."""
    acc: dict[str, dict] = {}
    for node, term, value in rows:
        a = acc.setdefault(node, {"parents": {}})
        if term == INTERCEPT:
            a["intercept"] = value
        elif term == SIGMA:
            a["sigma"] = value
        else:
            a["parents"][term] = value
    out = {}
    for node, a in acc.items():
        ps = sorted(a["parents"])
        out[node] = NodeFit(node, ps, a.get("intercept", 0.0), np.array([a["parents"][p] for p in ps]), a.get("sigma", 0.0), float("nan"))
    return out


@dataclass
class JointNormal:
    nodes: list[str]
    mean: np.ndarray
    cov: np.ndarray

    def index(self, names) -> list[int]:
        pos = {n: i for i, n in enumerate(self.nodes)}
        return [pos[n] for n in names]

    def marginal(self, names) -> "JointNormal":
        idx = self.index(names)
        return JointNormal(list(names), self.mean[idx], self.cov[np.ix_(idx, idx)])

    def condition(self, target: str, evidence: list[str]):
        """Coefficients of E[target | evidence] = a + b . e, and the conditional variance."""
        t = self.index([target])[0]
        e = self.index(evidence)
        if not e:
            return float(self.mean[t]), np.zeros(0), float(self.cov[t, t])
        see = self.cov[np.ix_(e, e)]
        ste = self.cov[t, e]
        b = np.linalg.solve(see, ste)
        a = float(self.mean[t] - b @ self.mean[e])
        var = float(self.cov[t, t] - ste @ b)
        return a, b, max(var, 0.0)


def joint(fits: dict[str, NodeFit]) -> JointNormal:
    """The joint normal law of a fitted acyclic network."""
    nodes = sorted(fits)
    pos = {n: i for i, n in enumerate(nodes)}
    p = len(nodes)
    w = np.zeros((p, p))
    c = np.zeros(p)
    s2 = np.zeros(p)
    for n, f in fits.items():
        i = pos[n]
        c[i] = f.intercept
        s2[i] = f.sigma ** 2
        for par, b in zip(f.parents, f.slopes):
            w[i, pos[par]] = b
    inv = np.linalg.inv(np.eye(p) - w)
    return JointNormal(nodes, inv @ c, inv @ np.diag(s2) @ inv.T)
