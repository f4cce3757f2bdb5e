"""Sliding windows over a long panel.

A company's rows are bounded by the number of periods, so the panel is
hash-partitioned by entity once and each entity's rows are gathered into a small
array by period position, with an aggregate that needs no second exchange
(the partitioning already satisfies it).  Each entity then explodes into its
``T - L + 1`` windows by array lookups.  Shuffling the raw rows first keeps the one
exchange the size of the input; Spark leaves it out where the panel comes
partitioned by entity.

Adjacency is by position in ``spec.periods``: a missing year stays a gap of
nulls and is never bridged to the next year present.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import PanelSpec

COMPLETE = "_complete"


def _all_present(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def build(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Every entity's windows, with an internal ``_complete`` flag.

    A window is complete when the entity has a row in every period of the window
    and every value column, statics included, is non-null in each of them.
    ``(entity, period)`` must be a key of ``panel`` (the cleaning step makes it
    one), so each entity gathers at most ``len(spec.periods)`` rows.
    """
    periods = list(spec.periods)
    values = list(spec.value_columns)
    position = F.array_position(F.array(*[F.lit(p) for p in periods]), F.col(spec.period)).cast("int") - 1
    rows = panel.select(
        spec.entity,
        position.alias("_pos"),
        F.struct(*[F.col(c) for c in values], _all_present(values).alias("_full")).alias("_row"),
    ).where(F.col("_pos") >= 0)
    gathered = [f"_row_{i}" for i in range(len(periods))]
    by_entity = rows.repartition(spec.entity).groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(F.when(F.col("_pos") == i, F.col("_row"))).alias(c) for i, c in enumerate(gathered)]
    )
    found = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in gathered])
    twice = F.raise_error(F.lit(f"{spec.entity} has several rows in one {spec.period}"))
    by_entity = by_entity.select(spec.entity, F.when(F.col("_n") == found, F.array(*gathered)).otherwise(twice).alias("_rows"))
    starts = by_entity.select(
        spec.entity, "_rows", F.explode(F.sequence(F.lit(0), F.lit(len(spec.starts) - 1))).alias("_i")
    )
    layers = [F.get(F.col("_rows"), F.col("_i") + F.lit(k)) for k in range(spec.window)]
    names = F.array(*[F.lit(str(p)) for p in periods])
    label = F.concat_ws("_", *[F.element_at(names, F.col("_i") + F.lit(k + 1)) for k in range(spec.window)])
    complete = reduce(lambda a, b: a & b, [F.coalesce(layer["_full"], F.lit(False)) for layer in layers])
    return starts.select(
        F.concat_ws("_", label, F.col(spec.entity)).alias("report_id"),
        spec.entity,
        F.element_at(F.array(*[F.lit(p) for p in periods]), F.col("_i") + F.lit(1)).alias("window_start"),
        *[layers[k - 1][v].alias(spec.node(v, k)) for v in spec.dynamic for k in spec.layers],
        *[layers[0][s].alias(s) for s in spec.statics],
        complete.alias(COMPLETE),
    )


def report_windows(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """One report per entity and window start, gaps kept as nulls, unscaled."""
    return build(panel, spec).drop(COMPLETE)


def complete_windows(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """The windows training uses: every period present and every value non-null.

    Statics are collapsed to the window's first period; a static missing in a
    later period still drops the window.
    """
    return only_complete(build(panel, spec))


def only_complete(windows: DataFrame) -> DataFrame:
    return windows.where(F.col(COMPLETE)).drop(COMPLETE)


def split(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all reports, complete windows) from one ``build`` output."""
    return windows.drop(COMPLETE), only_complete(windows)


def pivot_panel(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Long to wide: one row per entity with ``<column>_<period>`` for every value
    column and period of ``spec``; a period the entity lacks gives nulls.

    ``(entity, period)`` must be a key.  Periods outside ``spec.periods`` are
    left out, and the period list is given, so the pivot needs no pass to find
    its values; the aggregate after the shuffle by entity sees at most one row per
    period.
    """
    periods = list(spec.periods)
    values = list(spec.value_columns)
    aggs = [
        F.max(F.when(F.col(spec.period) == F.lit(p), F.col(c))).alias(f"{c}_{p}")
        for c in values
        for p in periods
    ]
    return panel.where(F.col(spec.period).isin(*periods)).groupBy(spec.entity).agg(*aggs)
