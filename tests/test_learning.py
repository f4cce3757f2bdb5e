"""Structure learning: planted graphs, constraint laws, bootstrap summaries."""

import itertools

import numpy as np
import pytest

from panelnet.operators import bootstrap, graphs, moments, structure
from panelnet.plans import learning

NAMES = ["x1", "x2", "x3", "x4", "x5"]


def planted(n=4000, seed=7):
    """x1 -> x3 <- x2, x3 -> x4; x5 independent."""
    rng = np.random.default_rng(seed)
    x1, x2, x5 = rng.normal(size=(3, n))
    x3 = 0.8 * x1 - 0.6 * x2 + 0.5 * rng.normal(size=n)
    x4 = 1.5 * x3 + 0.7 * rng.normal(size=n)
    return np.column_stack([x1, x2, x3, x4, x5])


def m2_of(x):
    c = x - x.mean(axis=0)
    return c.T @ c


@pytest.mark.parametrize("algorithm", ["hc", "tabu"])
def test_score_search_recovers_a_planted_graph(algorithm):
    x = planted()
    arcs = set(structure.learn(algorithm, len(x), m2_of(x), NAMES, [], []))
    assert arcs == {("x1", "x3"), ("x2", "x3"), ("x3", "x4")}


@pytest.mark.parametrize("algorithm", ["iamb", "fast.iamb", "inter.iamb"])
def test_blanket_search_finds_the_skeleton_and_collider(algorithm):
    x = planted()
    arcs = set(structure.learn(algorithm, len(x), m2_of(x), NAMES, [], []))
    skeleton = {tuple(sorted(a)) for a in arcs}
    assert skeleton == {("x1", "x3"), ("x2", "x3"), ("x3", "x4")}
    assert ("x1", "x3") in arcs and ("x3", "x1") not in arcs
    assert ("x2", "x3") in arcs and ("x3", "x2") not in arcs
    assert ("x3", "x4") in arcs and ("x4", "x3") not in arcs  # else x4 would be in the collider too


@pytest.mark.parametrize("algorithm", ["iamb", "fast.iamb", "inter.iamb"])
def test_blanket_search_separates_large_blankets_soon(algorithm):
    """A hub with 12 causes and 8 effects: trying every subset of its blanket would take hours."""
    rng = np.random.default_rng(5)
    causes = rng.normal(size=(12, 20_000))
    hub = causes.sum(axis=0) + rng.normal(size=20_000)
    effects = hub + 2 * rng.normal(size=(8, 20_000))
    names = [f"c{i:02}" for i in range(12)] + ["hub"] + [f"e{i}" for i in range(8)]
    x = np.column_stack([*causes, hub, *effects])
    arcs = set(structure.learn(algorithm, len(x), m2_of(x), names, [], [], alpha=1e-4))
    assert arcs == {(c, "hub") for c in names[:12]} | {("hub", e) for e in names[13:]}


def all_equivalent(adj, required, forbidden):
    """By trying every direction of every edge: which directions occur among acyclic graphs with the same colliders."""
    def colliders(g):
        p = len(g)
        return {(x, z, y) for z in range(p) for x in range(p) for y in range(x) if g[x, z] and g[y, z] and not g[x, y] and not g[y, x]}

    edges, found = list(zip(*np.nonzero(adj))), np.zeros_like(adj)
    for flips in itertools.product([False, True], repeat=len(edges)):
        g = np.zeros_like(adj)
        for (a, b), flip in zip(edges, flips):
            g[(b, a) if flip else (a, b)] = True
        if structure.is_acyclic(g) and colliders(g) == colliders(adj) and not (required & ~g).any() and not (forbidden & g).any():
            found |= g
    return found


def test_equivalence_class_has_the_directions_that_occur():
    rng = np.random.default_rng(4)
    for _ in range(150):
        order = rng.permutation(5)
        adj = np.triu(rng.random((5, 5)) < rng.choice([0.3, 0.6, 0.9]), 1)[np.ix_(order, order)]
        required = adj & (rng.random((5, 5)) < 0.15)
        forbidden = ~adj & (rng.random((5, 5)) < 0.15)
        assert (structure.equivalence_class(adj, required, forbidden) == all_equivalent(adj, required, forbidden)).all()


def test_directions_of_a_chain_stay_open_and_those_of_a_collider_do_not(spark):
    rng = np.random.default_rng(3)
    a, c = rng.normal(size=(2, 2000))
    chain, collider = a + rng.normal(size=2000), a + c + rng.normal(size=2000)

    def learned(b, c, required=(), forbidden=()):
        rows = [(f"r{i}", *map(float, v)) for i, v in enumerate(zip(a, b, c))]
        df = spark.createDataFrame(rows, "report_id STRING, a DOUBLE, b DOUBLE, c DOUBLE")
        net = bootstrap.NetworkLearner(replicates=20).fit(df, list("abc"), required, forbidden)
        strengths = {(r.src, r.dst): r.direction for r in net.strengths.where("strength = 1").collect()}
        return strengths, {(r.src, r.dst) for r in net.directed.collect()}

    after = chain + rng.normal(size=2000)
    strengths, directed = learned(chain, after)
    assert set(strengths.values()) == {0.5} and {("a", "b"), ("b", "c")} <= set(strengths) and not directed
    strengths, directed = learned(chain, after, required=[("b", "a")])
    assert strengths["b", "a"] == 1.0 and ("b", "a") in directed
    strengths, directed = learned(collider, c, forbidden=[("a", "c"), ("c", "a")])
    assert strengths["a", "b"] == strengths["c", "b"] == 1.0 and directed == {("a", "b"), ("c", "b")}


def test_constraints_hold():
    x = planted()
    required, forbidden = [("x5", "x4")], [("x1", "x3"), ("x3", "x1")]
    for algorithm in ("hc", "tabu"):
        arcs = set(structure.learn(algorithm, len(x), m2_of(x), NAMES, required, forbidden))
        assert set(required) <= arcs and not (set(forbidden) & arcs)
        idx = {n: i for i, n in enumerate(NAMES)}
        adj = np.zeros((5, 5), bool)
        for s, d in arcs:
            adj[idx[s], idx[d]] = True
        assert structure.is_acyclic(adj)


def test_unknown_algorithm_is_rejected():
    with pytest.raises(ValueError):
        structure.learn("gs", 10, np.eye(2), ["a", "b"], [], [])


def test_moments_do_not_depend_on_partitioning(spark):
    x = planted(n=600)
    rows = [(f"r{i}", *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "report_id STRING, " + ", ".join(f"{n} DOUBLE" for n in NAMES))
    a = bootstrap.replicate_moments(df.repartition(1), NAMES, 3).orderBy("replicate").collect()
    b = bootstrap.replicate_moments(df.repartition(7), NAMES, 3).orderBy("replicate").collect()
    for ra, rb in zip(a, b):
        assert ra.n == rb.n and np.allclose(ra.m2, rb.m2) and np.allclose(ra.mean, rb.mean)
    assert np.allclose(np.asarray(a[0].m2).reshape(5, 5), m2_of(x))


def test_bootstrap_graphs_do_not_depend_on_partitioning(spark):
    x = planted(n=800)
    rows = [(f"r{i}", *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "report_id STRING, " + ", ".join(f"{n} DOUBLE" for n in NAMES))
    runs = []
    for parts in (1, 5):
        mom = bootstrap.replicate_moments(df.repartition(parts), NAMES, 4)
        g = bootstrap.learn_graphs(mom, NAMES, [], [], "tabu", 4)
        runs.append(sorted(tuple(r) for r in g.collect()))
    assert runs[0] == runs[1]


def test_threshold_example(spark):
    s = spark.createDataFrame([("a", str(i), float(v), 1.0) for i, v in enumerate([0, 0, .1, .2, .9, 1, 1, 1])],
                              "src STRING, dst STRING, strength DOUBLE, direction DOUBLE")
    assert bootstrap.threshold_of(s).first().threshold == pytest.approx(0.2)


def test_consensus_skips_cycles_and_ties(spark):
    rows = [("a", "b", 1.0, 1.0), ("b", "c", 0.9, 1.0), ("c", "a", 0.8, 1.0), ("c", "d", 0.7, 0.5),
            ("d", "c", 0.7, 0.5), ("d", "e", 0.1, 1.0)]
    s = spark.createDataFrame(rows, "src STRING, dst STRING, strength DOUBLE, direction DOUBLE")
    avg = bootstrap.consensus(spark, s, 0.2)
    got = sorted((r.src, r.dst) for r in avg.collect())
    assert got == [("a", "b"), ("b", "c"), ("c", "d")]
    assert sorted((r.src, r.dst) for r in bootstrap.directed_only(avg).collect()) == [("a", "b"), ("b", "c")]


def test_graph_size_examples(spark):
    arcs = spark.createDataFrame([("x", "z"), ("y", "z")], "src STRING, dst STRING")
    nodes = spark.createDataFrame([("x",), ("y",), ("z",)], "node STRING")
    assert graphs.blanket_size(arcs, nodes).first().avg_mb_size == 2.0
    assert graphs.neighbour_size(arcs, nodes).first().avg_nbr_size == 1.33


def test_learned_graphs_obey_the_constraints(spark, tiny):
    data, nodes, _ = learning.learning_data(spark, tiny)
    required, forbidden = learning.constraint_lists(spark, tiny)
    m = moments.compute(data, nodes)[0]
    scores = {}
    for algorithm in ("hc", "tabu"):
        arcs = structure.learn(algorithm, m.n, m.m2, nodes, required, forbidden)
        assert set(required) <= set(arcs) and not (set(forbidden) & set(arcs))
        scores[algorithm] = structure.graph_score(m.n, m.m2, nodes, arcs)
    assert scores["tabu"] >= scores["hc"] - 1e-6


def test_stored_model_is_used_instead_of_training_again(spark, tiny):
    import tempfile

    from panelnet.plans import network
    from panelnet.sources.store import TableStore

    boot = learning.Bootstrap(spark, tiny, replicates=5)
    folder = tempfile.mkdtemp(prefix="model-")
    learning.write_model(boot, TableStore(spark, folder))
    spark.conf.set(learning.MODEL_DIR_SETTING, folder)
    try:
        stored = learning.trained(spark, tiny)
        assert isinstance(stored, learning.StoredModel)
        assert stored.threshold == boot.threshold
        live = learning.strength_frame(boot, network.node_table(spark, tiny)).first()
        assert learning.strength_summary(spark, tiny).first() == live
        a, b = learning.gaussian.joint(stored.fits()), learning.gaussian.joint(boot.fits())
        assert a.nodes == b.nodes and np.allclose(a.cov, b.cov, rtol=1e-12)
    finally:
        spark.conf.unset(learning.MODEL_DIR_SETTING)


def test_binned_learning_obeys_its_constraints(spark, tiny):
    from panelnet.plans import features, network
    from panelnet.operators import arcs

    got = {tuple(r) for r in learning.learn_tabu_binned(spark, tiny).collect()}
    required, forbidden = arcs.constraint_lists(network.arc_constraints_binned(spark, tiny))
    assert set(required) <= got and not (set(forbidden) & got)
    assert acyclic_names(got)


def acyclic_names(arcs_set):
    names = sorted({n for a in arcs_set for n in a})
    idx = {n: i for i, n in enumerate(names)}
    adj = np.zeros((len(names), len(names)), bool)
    for s, d in arcs_set:
        adj[idx[s], idx[d]] = True
    return structure.is_acyclic(adj)
