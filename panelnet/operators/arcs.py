"""Arc tables of a dynamic network: nodes, candidate, forbidden and required arcs.

A node is a column of the windowed table.  A dynamic variable ``v`` gives one node
per layer, ``v_1 .. v_L`` (layer 1 the oldest); a static variable is one node in
layer 0.  Every arc table is ``(src, dst)``.

All of these tables are built from the indicator catalog and the analyst lists,
never from the panel, so their size is bounded by ``nodes^2`` (35 nodes give at
most 1,225 arcs).  Joins between node tables therefore broadcast one side; the
theta joins below are pairings of catalog rows, not of data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import DYNAMIC

ARC_COLUMNS = ["src", "dst"]
WHITELIST, BLACKLIST, KNOWN = "whitelist", "blacklist", "known"
REQUIRED, FORBIDDEN = "required", "forbidden"


def nodes(catalog: DataFrame, window: int) -> DataFrame:
    """``(node, variable, layer, kind)`` for an indicator catalog ``(kpi_code, kpi_role, ...)``."""
    if window < 1:
        raise ValueError("window length must be at least 1")
    dyn = catalog.where(F.col("kpi_role") == DYNAMIC).select(
        F.col("kpi_code").alias("variable"),
        F.col("kpi_role").alias("kind"),
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("layer"),
    )
    dyn = dyn.select(
        F.concat_ws("_", "variable", F.col("layer").cast("string")).alias("node"), "variable", "layer", "kind"
    )
    static = catalog.where(F.col("kpi_role") != DYNAMIC).select(
        F.col("kpi_code").alias("node"), F.col("kpi_code").alias("variable"), F.lit(0).alias("layer"),
        F.col("kpi_role").alias("kind"),
    )
    return dyn.unionByName(static)


def _dynamic(n: DataFrame) -> DataFrame:
    return n.where(F.col("kind") == DYNAMIC)


def _static(n: DataFrame) -> DataFrame:
    return n.where(F.col("kind") != DYNAMIC)


def _pairs(a: DataFrame, b: DataFrame, cond=None) -> DataFrame:
    """Arcs from nodes of ``a`` to nodes of ``b`` that satisfy ``cond(a, b)``."""
    left, right = a.alias("a"), F.broadcast(b.alias("b"))
    on = cond(F.col("a.layer"), F.col("b.layer"), F.col("a.variable"), F.col("b.variable")) if cond else F.lit(True)
    return left.join(right, on, "inner").select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def candidate_arcs(n: DataFrame) -> DataFrame:
    """Every arc from a layer to any later layer, and every static-to-dynamic arc."""
    forward = _pairs(_dynamic(n), _dynamic(n), lambda la, lb, va, vb: la < lb)
    from_static = _pairs(_static(n), _dynamic(n))
    return forward.unionByName(from_static).distinct()


def persistence_arcs(n: DataFrame) -> DataFrame:
    """``v_i -> v_j`` for each dynamic variable and all layers ``i < j``."""
    return _pairs(_dynamic(n), _dynamic(n), lambda la, lb, va, vb: (va == vb) & (la < lb))


def within_layer_arcs(n: DataFrame, window: int) -> DataFrame:
    """All ordered pairs, loops included, inside each layer but the last."""
    return _pairs(_dynamic(n), _dynamic(n), lambda la, lb, va, vb: (la == lb) & (la < F.lit(window)))


def backward_arcs(n: DataFrame) -> DataFrame:
    """Every dynamic arc from a later layer to an earlier one."""
    return _pairs(_dynamic(n), _dynamic(n), lambda la, lb, va, vb: la > lb)


def into_static_arcs(n: DataFrame) -> DataFrame:
    """Every arc from a dynamic node into a static one."""
    return _pairs(_dynamic(n), _static(n))


def first_layer_pairs(n: DataFrame) -> DataFrame:
    return _pairs(_dynamic(n), _dynamic(n), lambda la, lb, va, vb: (la == F.lit(1)) & (lb == F.lit(1)))


def temporal_blacklist(n: DataFrame) -> DataFrame:
    """Backward arcs plus every ordered pair inside layer 1, loops included."""
    return backward_arcs(n).unionByName(first_layer_pairs(n)).distinct()


def all_pairs(n: DataFrame) -> DataFrame:
    """Every ordered pair of nodes, loops included."""
    return _pairs(n, n)


def arc_complement(n: DataFrame, whitelist: DataFrame) -> DataFrame:
    """All ordered pairs except the whitelisted arcs: fixes the graph to the whitelist."""
    return all_pairs(n).join(F.broadcast(whitelist.select(*ARC_COLUMNS)), ARC_COLUMNS, "left_anti")


def valid_arcs(rules: DataFrame, n: DataFrame, lists=(WHITELIST, BLACKLIST)) -> DataFrame:
    """``(list_name, src, dst)`` rows of the analyst lists whose ends are both nodes
    (exact names) and differ, once each."""
    names = F.broadcast(n.select(F.col("node")))
    picked = rules.where(F.col("list_name").isin(*lists)).where(F.col("src") != F.col("dst"))
    picked = picked.join(names.withColumnRenamed("node", "src"), "src", "left_semi")
    picked = picked.join(names.withColumnRenamed("node", "dst"), "dst", "left_semi")
    return picked.select("list_name", "src", "dst").distinct()


def with_reason(rows: DataFrame, n: DataFrame) -> DataFrame:
    """Arcs with the ``reason`` why they can't be used: a loop, or an end that names no node exactly; null if they can."""
    names = n.select("node").distinct()
    ends = [F.broadcast(names.select(F.col("node").alias(f"_{end}"))) for end in ARC_COLUMNS]
    known = rows.join(ends[0], F.col("src") == F.col("_src"), "left").join(ends[1], F.col("dst") == F.col("_dst"), "left")
    reason = F.when(F.col("src") == F.col("dst"), "loop").when(F.col("_src").isNull() | F.col("_dst").isNull(), "unknown node")
    return known.select(*rows.columns, reason.alias("reason"))


def arc_list(valid: DataFrame, name: str) -> DataFrame:
    return valid.where(F.col("list_name") == name).select(*ARC_COLUMNS).distinct()


def known_structure_arcs(rules: DataFrame, n: DataFrame, window: int) -> DataFrame:
    """Expand variable-level known arcs ``a -> b`` to ``a_i -> b_j`` for ``i < j`` and
    ``a_L -> b_L``, plus every persistence arc.  Rows naming anything other than two
    dynamic variables are ignored; a variable is never made its own parent."""
    dyn = _dynamic(n)
    known = rules.where(F.col("list_name") == KNOWN).select(F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    a = F.broadcast(dyn.select(F.col("variable").alias("a"), F.col("node").alias("src"), F.col("layer").alias("la")))
    b = F.broadcast(dyn.select(F.col("variable").alias("b"), F.col("node").alias("dst"), F.col("layer").alias("lb")))
    expanded = (
        known.join(a, "a").join(b, "b")
        .where((F.col("la") < F.col("lb")) | ((F.col("la") == F.lit(window)) & (F.col("lb") == F.lit(window))))
        .where(F.col("src") != F.col("dst"))
        .select(*ARC_COLUMNS)
    )
    return expanded.unionByName(persistence_arcs(n)).distinct()


def touches(arcs: DataFrame, n: DataFrame, target: str) -> DataFrame:
    """Arcs with an end that is the node ``target`` or a node of the variable ``target``
    (exact names, never a pattern)."""
    var = F.broadcast(n.select("node", "variable"))
    with_vars = (
        arcs.join(var.withColumnRenamed("node", "src").withColumnRenamed("variable", "_sv"), "src", "left")
        .join(var.withColumnRenamed("node", "dst").withColumnRenamed("variable", "_dv"), "dst", "left")
    )
    t = F.lit(target)
    hit = (F.col("src") == t) | (F.col("dst") == t) | (F.col("_sv") == t) | (F.col("_dv") == t)
    return with_vars.where(F.coalesce(hit, F.lit(False))).select(*ARC_COLUMNS)


def correlated_arcs(candidates: DataFrame, correlations: DataFrame, threshold: float) -> DataFrame:
    """Candidate arcs whose end nodes' |correlation| is strictly above ``threshold``.

    ``correlations`` holds each unordered pair once as ``(src < dst, abs_corr)``; an
    undefined (null) correlation drops the arc.
    """
    corr = F.broadcast(correlations.select(F.col("src").alias("_lo"), F.col("dst").alias("_hi"), "abs_corr"))
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    joined = candidates.join(corr, (lo == F.col("_lo")) & (hi == F.col("_hi")), "inner")
    return joined.where(F.col("abs_corr") > F.lit(threshold)).select("src", "dst", "abs_corr")


def constraints(
    n: DataFrame,
    correlations: DataFrame,
    valid: DataFrame,
    window: int,
    corr_threshold: float = 0.4,
    forbid_within_layer: bool = True,
    known: DataFrame | None = None,
    fix_to_whitelist: bool = False,
) -> DataFrame:
    """``(kind, src, dst)`` with kind ``required`` or ``forbidden``.

    Required: the known structure (or else the time-ordered candidates) whose ends
    correlate above the cut, minus the blacklist and, if asked, within-layer arcs,
    plus the whitelist.  Forbidden: backward arcs, within-layer arcs without loops
    if asked, arcs into statics and the blacklist -- or, with ``fix_to_whitelist``,
    every arc but the whitelisted ones, which fixes the graph to the whitelist.  A
    required arc is never also forbidden, and no loop is listed.
    """
    black, white = arc_list(valid, BLACKLIST), arc_list(valid, WHITELIST)
    base = known if known is not None else candidate_arcs(n)
    required = correlated_arcs(base, correlations, corr_threshold).select(*ARC_COLUMNS)
    within = within_layer_arcs(n, window).where(F.col("src") != F.col("dst"))
    if forbid_within_layer:
        required = required.join(F.broadcast(within), ARC_COLUMNS, "left_anti")
    required = required.join(F.broadcast(black), ARC_COLUMNS, "left_anti").unionByName(white).distinct()
    if fix_to_whitelist:
        forbidden = arc_complement(n, white).where(F.col("src") != F.col("dst"))
    else:
        forbidden = backward_arcs(n).unionByName(into_static_arcs(n)).unionByName(black)
        if forbid_within_layer:
            forbidden = forbidden.unionByName(within)
    forbidden = forbidden.distinct().join(F.broadcast(required), ARC_COLUMNS, "left_anti")
    return required.select(F.lit(REQUIRED).alias("kind"), *ARC_COLUMNS).unionByName(
        forbidden.select(F.lit(FORBIDDEN).alias("kind"), *ARC_COLUMNS)
    )


def arc_pairs(df: DataFrame) -> list[tuple[str, str]]:
    """Collect an arc table; it has at most nodes^2 rows."""
    return sorted((r.src, r.dst) for r in df.select(*ARC_COLUMNS).collect())


def constraint_lists(cons: DataFrame) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """(required, forbidden) arc lists of a constraints table (at most nodes^2 rows)."""
    rows = cons.collect()
    req = sorted((r.src, r.dst) for r in rows if r.kind == REQUIRED)
    forb = sorted((r.src, r.dst) for r in rows if r.kind == FORBIDDEN)
    return req, forb
