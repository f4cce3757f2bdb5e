"""Panel specification: which columns play which role, and how windows are cut.

A panel is a long table with one row per entity and period.  Its columns fall
into five roles: the entity key, the period, dynamic indicators that change every
period, static continuous attributes and static discrete attributes.  Windows of
``window`` consecutive periods (by position in ``periods``, not by calendar) turn
it into network nodes: a dynamic variable ``v`` gives ``v_1 .. v_L`` (layer 1 the
oldest), a static one keeps its own name and sits in layer 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

# Indicator columns of a yearly tax filing.
KPI_COLUMNS = tuple(f"kpi_{i:02d}" for i in range(1, 17))

# Codes the filing systems use for a missing indicator value.
MISSING_SENTINELS = (1e10, -1010101010.0)

# Fiscal years a filing may cover.
FIRST_YEAR, LAST_YEAR = 2015, 2023

DYNAMIC, STATIC_CONTINUOUS, STATIC_DISCRETE = "dynamic", "static_continuous", "static_discrete"


@dataclass(frozen=True)
class PanelSpec:
    entity: str
    period: str
    periods: tuple[int, ...]
    dynamic: tuple[str, ...]
    static_continuous: tuple[str, ...] = ()
    static_discrete: tuple[str, ...] = ()
    window: int = 2

    def __post_init__(self):
        if not 1 <= self.window <= len(self.periods):
            raise ValueError(f"window length {self.window} must lie in 1..{len(self.periods)}")
        if len(set(self.periods)) != len(self.periods):
            raise ValueError("periods must be distinct")

    # -- nodes ---------------------------------------------------------------
    @staticmethod
    def node(variable: str, layer: int) -> str:
        return f"{variable}_{layer}" if layer else variable

    @property
    def layers(self) -> range:
        return range(1, self.window + 1)

    @property
    def dynamic_nodes(self) -> list[str]:
        return [self.node(v, k) for v in self.dynamic for k in self.layers]

    @property
    def statics(self) -> tuple[str, ...]:
        return self.static_continuous + self.static_discrete

    @property
    def numeric_nodes(self) -> list[str]:
        """Dynamic nodes variable by variable, then the static continuous ones."""
        return self.dynamic_nodes + list(self.static_continuous)

    @property
    def nodes(self) -> list[str]:
        return self.numeric_nodes + list(self.static_discrete)

    @property
    def last_layer_nodes(self) -> list[str]:
        return [self.node(v, self.window) for v in self.dynamic]

    @property
    def value_columns(self) -> tuple[str, ...]:
        return self.dynamic + self.statics

    @property
    def starts(self) -> tuple[int, ...]:
        """Periods at which a window can start."""
        return self.periods[: len(self.periods) - self.window + 1]


FILINGS_SPEC = PanelSpec(
    entity="tax_id",
    period="fiscal_year",
    periods=tuple(range(FIRST_YEAR, LAST_YEAR + 1)),
    dynamic=KPI_COLUMNS,
    static_continuous=("company_age", "charter_capital"),
    static_discrete=("sector_code",),
    window=2,
)


def null_if_missing(c, sentinels=MISSING_SENTINELS):
    """NaN and the missing-value sentinels become NULL; everything else passes."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col) | col.isin(*sentinels), F.lit(None).cast("double")).otherwise(col)


def cast_roles(df, spec: PanelSpec):
    """Cast a panel to its roles' types: dynamic and static continuous columns to
    double (text that is not a number becomes null), static discrete columns to
    text, the period to int.  Other columns pass unchanged."""
    continuous = set(spec.dynamic) | set(spec.static_continuous)
    discrete = set(spec.static_discrete)

    def typed(c):
        if c in continuous:
            return F.col(c).try_cast("double").alias(c)
        if c in discrete:
            return F.col(c).cast("string").alias(c)
        if c == spec.period:
            return F.col(c).try_cast("int").alias(c)
        return F.col(c)

    return df.select(*[typed(c) for c in df.columns])
