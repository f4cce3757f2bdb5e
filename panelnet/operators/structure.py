"""Structure search for linear-Gaussian networks from a moment matrix.

Everything here works on one replicate's moments (count and centred
cross-products), which a distributed pass has already reduced the data to, so a
search costs the same whatever the number of rows.  The Spark job runs one search
per bootstrap replicate in its own task (see ``panelnet.plans.learning``).

Score-based search (hill climbing, tabu) maximises the Gaussian BIC
``sum_j -n/2 (ln(2 pi RSS_j / n) + 1) - (|P_j| + 2)/2 ln n``.  Constraint-based
search (the IAMB family) grows and shrinks Markov blankets with Fisher-z tests of
partial correlations, then orients colliders and what follows from them.  Both keep required arcs and never
add forbidden ones.  Nodes are indexed in text order of their names, so ties
between equal gains go to the smaller ``(src, dst)`` pair.
"""

from __future__ import annotations

import itertools
import math
from collections import deque

import numpy as np

from ..functions import normal_np

HC, TABU, IAMB, FAST_IAMB, INTER_IAMB = "hc", "tabu", "iamb", "fast.iamb", "inter.iamb"
ALGORITHMS = (HC, TABU, IAMB, FAST_IAMB, INTER_IAMB)

# Smallest residual share of variance a node may keep; below it a parent set is singular.
_SINGULAR = 1e-10
_ADD, _DEL, _REV = 0, 1, 2


class BicScorer:
    """Gaussian BIC of a node given a parent set, computed on the correlation scale."""

    def __init__(self, n: float, m2: np.ndarray):
        self.n = float(n)
        self.m2 = np.asarray(m2, dtype=float)
        d = np.sqrt(np.clip(np.diag(self.m2), 0.0, None))
        self.usable = d > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.m2 / np.outer(d, d)
        r[~np.isfinite(r)] = 0.0
        np.fill_diagonal(r, 1.0)
        self.r = r
        self.log_n = math.log(self.n) if self.n > 0 else 0.0
        self._cache: dict[tuple[int, tuple[int, ...]], float] = {}

    def residual_share(self, j: int, parents: tuple[int, ...]) -> float | None:
        """RSS / total sum of squares of node ``j`` on ``parents``; None if singular."""
        if not parents:
            return 1.0
        idx = list(parents)
        a = self.r[np.ix_(idx, idx)]
        if len(idx) > 1 and np.linalg.eigvalsh(a)[0] < _SINGULAR:
            return None
        b = self.r[idx, j]
        share = 1.0 - float(b @ np.linalg.solve(a, b))
        return max(share, _SINGULAR)

    def node(self, j: int, parents: tuple[int, ...]) -> float:
        key = (j, parents)
        hit = self._cache.get(key)
        if hit is not None:
            return hit
        if not self.usable[j]:
            # A constant node: its likelihood does not depend on its parents.
            score = -(len(parents) + 2) / 2.0 * self.log_n
        else:
            share = self.residual_share(j, parents)
            if share is None:
                score = -math.inf
            else:
                rss = self.m2[j, j] * share
                score = -self.n / 2.0 * (math.log(2.0 * math.pi * rss / self.n) + 1.0) - (len(parents) + 2) / 2.0 * self.log_n
        self._cache[key] = score
        return score

    def graph(self, adj: np.ndarray) -> float:
        return float(sum(self.node(j, tuple(np.flatnonzero(adj[:, j]))) for j in range(adj.shape[0])))


def closure(adj: np.ndarray) -> np.ndarray:
    """``reach[a, b]``: a directed path of one or more arcs leads from a to b."""
    reach = adj.copy()
    for k in range(adj.shape[0]):
        reach |= np.outer(reach[:, k], reach[k, :])
    return reach


def is_acyclic(adj: np.ndarray) -> bool:
    return not np.any(np.diag(closure(adj)))


def _masks(p: int, index: dict[str, int], arcs) -> np.ndarray:
    m = np.zeros((p, p), dtype=bool)
    for s, d in arcs:
        if s in index and d in index:
            m[index[s], index[d]] = True
    return m


class _Deltas:
    """Score change of adding or deleting each arc, kept per head node."""

    def __init__(self, scorer: BicScorer, adj: np.ndarray):
        self.scorer = scorer
        p = adj.shape[0]
        self.add = np.full((p, p), -np.inf)
        self.dele = np.full((p, p), -np.inf)
        for j in range(p):
            self.update(adj, j)

    def update(self, adj: np.ndarray, j: int) -> None:
        s = self.scorer
        parents = set(np.flatnonzero(adj[:, j]).tolist())
        base = s.node(j, tuple(sorted(parents)))
        for i in range(adj.shape[0]):
            if i == j:
                self.add[i, j] = self.dele[i, j] = -np.inf
            elif i in parents:
                self.dele[i, j] = s.node(j, tuple(sorted(parents - {i}))) - base
                self.add[i, j] = -np.inf
            else:
                self.add[i, j] = s.node(j, tuple(sorted(parents | {i}))) - base if s.usable[i] else -np.inf
                self.dele[i, j] = -np.inf


def _candidates(adj, deltas: _Deltas, required, allowed):
    """Gain of every legal move as a (3, p, p) array; -inf where illegal."""
    reach = closure(adj)
    add_ok = allowed & ~adj & ~adj.T & ~reach.T
    del_ok = adj & ~required
    # Another path i -> k ~> j makes reversing i -> j close a cycle.
    alt = (adj.astype(np.int64) @ reach.astype(np.int64)) > 0
    rev_ok = adj & ~required & allowed.T & ~alt
    g = np.full((3,) + adj.shape, -np.inf)
    g[_ADD] = np.where(add_ok, deltas.add, -np.inf)
    g[_DEL] = np.where(del_ok, deltas.dele, -np.inf)
    g[_REV] = np.where(rev_ok, deltas.dele + deltas.add.T, -np.inf)
    return g


def _apply(adj, deltas: _Deltas, kind: int, i: int, j: int) -> None:
    if kind == _ADD:
        adj[i, j] = True
        deltas.update(adj, j)
    elif kind == _DEL:
        adj[i, j] = False
        deltas.update(adj, j)
    else:
        adj[i, j] = False
        adj[j, i] = True
        deltas.update(adj, j)
        deltas.update(adj, i)


def _ordered_moves(g: np.ndarray, eps: float):
    """Legal moves by decreasing gain; gains within ``eps`` count as equal and are
    ordered by (src, dst) index, then move kind."""
    kinds, src, dst = np.nonzero(np.isfinite(g))
    if kinds.size == 0:
        return []
    gains = g[kinds, src, dst]
    top = gains.max()
    # Quantise relative to the largest gain so that rounding noise cannot reorder ties.
    scale = eps * max(1.0, abs(top))
    bucket = np.floor((top - gains) / scale)
    order = np.lexsort((kinds, dst, src, bucket))
    return [(float(gains[o]), int(kinds[o]), int(src[o]), int(dst[o])) for o in order]


def score_search(
    scorer: BicScorer,
    p: int,
    required: np.ndarray,
    forbidden: np.ndarray,
    tabu: bool = False,
    tabu_size: int = 10,
    max_tabu: int = 10,
    tol: float = 1e-6,
) -> np.ndarray:
    """Hill climbing (or tabu search) from the required arcs; returns the adjacency."""
    adj = required.copy()
    allowed = ~forbidden & ~np.eye(p, dtype=bool) & scorer.usable[:, None] & scorer.usable[None, :]
    deltas = _Deltas(scorer, adj)
    current = scorer.graph(adj)
    best_adj, best = adj.copy(), current
    visited: deque[bytes] = deque([adj.tobytes()], maxlen=tabu_size)
    fails = 0
    while True:  # each climb gains, and a tabu walk without gain ends by itself
        moves = _ordered_moves(_candidates(adj, deltas, required, allowed), 1e-9)
        if not moves:
            break
        if not tabu:
            gain, kind, i, j = moves[0]
            if gain <= tol:
                break
            _apply(adj, deltas, kind, i, j)
            current += gain
            continue
        chosen = None
        for gain, kind, i, j in moves:
            trial = adj.copy()
            if kind == _ADD:
                trial[i, j] = True
            elif kind == _DEL:
                trial[i, j] = False
            else:
                trial[i, j], trial[j, i] = False, True
            if trial.tobytes() not in visited:
                chosen = (gain, kind, i, j)
                break
        if chosen is None:
            break
        gain, kind, i, j = chosen
        _apply(adj, deltas, kind, i, j)
        visited.append(adj.tobytes())
        current += gain
        if current > best + tol:
            best, best_adj, fails = current, adj.copy(), 0
        else:
            fails += 1
            if fails >= max_tabu:
                break
    return best_adj if tabu else adj


# -- equivalent graphs --------------------------------------------------------------


def equivalence_class(adj: np.ndarray, required: np.ndarray, forbidden: np.ndarray) -> np.ndarray:
    """The graphs that the data cannot tell from the acyclic graph ``adj``, as one partly directed graph.

    Directions that hold in all such graphs within the constraints stay: those of
    colliders, of constraints, and what follows from them.  All other edges are set in
    both directions.
    """
    joined = adj | adj.T
    directed = adj & (required | forbidden.T)
    for z in range(len(adj)):
        parents = np.flatnonzero(adj[:, z])
        apart = ~joined[np.ix_(parents, parents)] & ~np.eye(len(parents), dtype=bool)
        directed[parents, z] |= apart.any(axis=1)
    return complete_directions(joined, directed)


def complete_directions(joined: np.ndarray, directed: np.ndarray) -> np.ndarray:
    """Direct each edge of ``joined`` whose other direction would add a collider or a cycle (Meek's rules)."""
    apart = ~joined & ~np.eye(len(joined), dtype=bool)
    while True:
        undirected = joined & ~directed & ~directed.T
        twice = _reach(directed, directed)
        found = _reach(directed.T, apart)  # a -> b - c, a and c apart: b -> c
        found |= twice  # a -> b -> c, a - c: a -> c
        for a, b in zip(*np.nonzero(undirected & ~found)):
            beside = undirected[a] & directed[:, b]  # a - c -> b, a - d -> b, c and d apart: a -> b
            behind = undirected[a] & twice[:, b] & apart[:, b]  # a - d -> c -> b, a and c joined, d and b apart: a -> b
            found[a, b] = apart[np.ix_(beside, beside)].any() or directed[np.ix_(behind, joined[a] & directed[:, b])].any()
        found &= undirected & ~found.T
        if not found.any():
            return directed | undirected
        directed = directed | found


def _reach(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs that a step of ``first`` and then one of ``second`` join."""
    return first.astype(int) @ second.astype(int) > 0


# -- constraint-based search ------------------------------------------------------


class PartialCorrelation:
    """Fisher-z tests of partial correlations on a correlation matrix of ``n`` rows."""

    def __init__(self, n: float, m2: np.ndarray, alpha: float = 0.05):
        self.scorer = BicScorer(n, m2)
        self.r = self.scorer.r
        self.n = float(n)
        self.alpha = alpha

    def correlation(self, x: int, y: int, given) -> float:
        """Partial correlation of two nodes; 0 where it is undefined."""
        idx = [x, y] + list(given)
        if not (self.scorer.usable[x] and self.scorer.usable[y]):
            return 0.0
        try:
            prec = np.linalg.inv(self.r[np.ix_(idx, idx)])
        except np.linalg.LinAlgError:
            return 0.0
        denom = math.sqrt(max(prec[0, 0] * prec[1, 1], 1e-300))
        return float(np.clip(-prec[0, 1] / denom, -0.9999999999, 0.9999999999))

    def pvalue(self, x: int, y: int, given) -> float:
        rho = self.correlation(x, y, given)
        dof = self.n - len(given) - 3
        if dof <= 0:
            return 1.0
        z = 0.5 * math.log((1 + rho) / (1 - rho)) * math.sqrt(dof)
        return float(2.0 * normal_np.sf(abs(z)))

    def dependent(self, x: int, y: int, given) -> bool:
        return self.pvalue(x, y, given) <= self.alpha


def _shrink(t: int, mb: list[int], test: PartialCorrelation) -> list[int]:
    changed = True
    while changed:
        changed = False
        for x in list(mb):
            rest = [m for m in mb if m != x]
            if not test.dependent(t, x, rest):
                mb.remove(x)
                changed = True
    return mb


def markov_blanket(t: int, p: int, test: PartialCorrelation, variant: str) -> list[int]:
    """Grow-shrink Markov blanket of node ``t``."""
    mb: list[int] = []
    while True:
        outside = [x for x in range(p) if x != t and x not in mb]
        if not outside:
            break
        pv = {x: test.pvalue(t, x, mb) for x in outside}
        significant = sorted((v, x) for x, v in pv.items() if v <= test.alpha)
        if not significant:
            break
        if variant == FAST_IAMB:
            before = list(mb)
            mb.extend(x for _, x in significant)
            mb = _shrink(t, mb, test)
            if sorted(mb) == sorted(before):
                break
            continue
        mb.append(significant[0][1])
        if variant == INTER_IAMB:
            mb = _shrink(t, mb, test)
    return sorted(_shrink(t, mb, test))


def separating_set(x: int, y: int, pool: set[int], test: PartialCorrelation) -> set[int] | None:
    """A small part of ``pool`` given which ``x`` and ``y`` are independent, or None.

    Found greedily, first by adding and then by removing the node that weakens their
    correlation most, so the number of tests grows with the square of the pool.
    """
    for start in (set(), set(pool)):
        found, left = set(start), set(pool)
        while test.dependent(x, y, sorted(found)) and left:
            best = min(sorted(left), key=lambda z: abs(test.correlation(x, y, sorted(found ^ {z}))))
            found ^= {best}
            left.remove(best)
        if not test.dependent(x, y, sorted(found)):
            for z in sorted(found):  # a node that isn't needed may be a common effect
                if not test.dependent(x, y, sorted(found - {z})):
                    found.remove(z)
            return found
    return None


def blanket_search(test: PartialCorrelation, p: int, required: np.ndarray, forbidden: np.ndarray, variant: str) -> np.ndarray:
    """Skeleton from symmetric Markov blankets, colliders oriented, constraints applied.

    Returns an adjacency in which an undirected edge is set in both directions.
    """
    blankets = [set(markov_blanket(t, p, test, variant)) for t in range(p)]
    adjacent = np.zeros((p, p), dtype=bool)
    sepsets: dict[tuple[int, int], set[int]] = {}
    for x in range(p):
        for y in range(x + 1, p):
            if y not in blankets[x] or x not in blankets[y]:  # a node's blanket separates it from all others
                sepsets[(x, y)] = blankets[x] if y not in blankets[x] else blankets[y]
                continue
            separated = separating_set(x, y, min(blankets[x] - {y}, blankets[y] - {x}, key=len), test)
            if separated is None:
                adjacent[x, y] = adjacent[y, x] = True
            else:
                sepsets[(x, y)] = separated
    directed = np.zeros((p, p), dtype=bool)
    for z in range(p):
        nbrs = np.flatnonzero(adjacent[z])
        for x, y in itertools.combinations(nbrs, 2):
            if adjacent[x, y]:
                continue
            if z not in sepsets.get((min(x, y), max(x, y)), set()):
                directed[x, z] = directed[y, z] = True
    out = adjacent.copy()
    # A collider orients both of its arcs; an arc oriented both ways stays undirected.
    one_way = directed & ~directed.T
    out[one_way.T] = False
    out &= ~forbidden
    out |= required
    out[required.T & ~required] = False
    np.fill_diagonal(out, False)
    return complete_directions(out | out.T, out & ~out.T)


def learn(algorithm: str, n: float, m2: np.ndarray, names: list[str], required_arcs, forbidden_arcs, alpha: float = 0.05,
          equivalent: bool = False) -> list[tuple[str, str]]:
    """Learn a structure over ``names`` (any order) from one replicate's moments.

    Returns ``(src, dst)`` arcs.  An undirected edge comes as both of its directions:
    the IAMB family may leave some, and so does the score if ``equivalent`` asks for
    the class of graphs that it rates alike.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown structure learning algorithm {algorithm!r}; use one of {ALGORITHMS}")
    order = sorted(range(len(names)), key=lambda i: names[i])
    sorted_names = [names[i] for i in order]
    m2s = np.asarray(m2, dtype=float)[np.ix_(order, order)]
    p = len(names)
    index = {nm: i for i, nm in enumerate(sorted_names)}
    required = _masks(p, index, required_arcs)
    forbidden = _masks(p, index, forbidden_arcs) & ~required
    if algorithm in (HC, TABU):
        adj = score_search(BicScorer(n, m2s), p, required, forbidden, tabu=algorithm == TABU)
        if equivalent:
            adj = equivalence_class(adj, required, forbidden)
    else:
        adj = blanket_search(PartialCorrelation(n, m2s, alpha), p, required, forbidden, algorithm)
    src, dst = np.nonzero(adj)
    return [(sorted_names[i], sorted_names[j]) for i, j in zip(src, dst)]


def graph_score(n: float, m2: np.ndarray, names: list[str], arcs) -> float:
    """BIC of the graph ``arcs`` over ``names``."""
    p = len(names)
    index = {nm: i for i, nm in enumerate(names)}
    return BicScorer(n, m2).graph(_masks(p, index, arcs))
