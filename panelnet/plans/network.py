"""Network structure jobs: nodes, arc lists and the constraints of learning.

Arc tables come from the indicator catalog and the analyst arc rules; only the
correlation cut reads the panel, through one distributed moments pass over the
complete training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import arcs
from . import common, features

WINDOW = common.SPEC.window
CORRELATION_CUT = 0.4
TARGET_VARIABLE = "kpi_03"


def node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return arcs.nodes(common.table(spark, data_dir, "kpi_catalog"), WINDOW)


def valid_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return arcs.valid_arcs(common.table(spark, data_dir, "arc_rules"), node_table(spark, data_dir))


def node_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's nodes for two-year windows: one row per node with its layer."""
    return node_table(spark, data_dir)


def candidate_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs allowed by time order: earlier to later layer, static to dynamic."""
    return arcs.candidate_arcs(node_table(spark, data_dir))


def persistence_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's arc from its earlier year to its later year."""
    return arcs.persistence_arcs(node_table(spark, data_dir))


def within_layer_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All arcs inside the earlier layer, loops included."""
    return arcs.within_layer_arcs(node_table(spark, data_dir), WINDOW)


def backward_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs running backwards in time."""
    return arcs.backward_arcs(node_table(spark, data_dir))


def into_static_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs from a yearly indicator into a static attribute."""
    return arcs.into_static_arcs(node_table(spark, data_dir))


def temporal_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward arcs plus all pairs inside the first layer."""
    return arcs.temporal_blacklist(node_table(spark, data_dir))


def arc_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair except the analyst whitelist."""
    n = node_table(spark, data_dir)
    valid = arcs.valid_arcs(common.table(spark, data_dir, "arc_rules"), n)
    return arcs.arc_complement(n, arcs.arc_list(valid, arcs.WHITELIST))


def valid_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst white- and blacklists, cleaned: known nodes, no loops, once each."""
    return valid_rules(spark, data_dir)


def known_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    n = node_table(spark, data_dir)
    return arcs.known_structure_arcs(common.table(spark, data_dir, "arc_rules"), n, WINDOW)


def known_structure_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variable-level known structure expanded to node arcs."""
    return known_arcs(spark, data_dir)


def target_subgraph(spark: SparkSession, data_dir: str, target: str = TARGET_VARIABLE) -> DataFrame:
    """The known-structure arcs touching one target variable (or node)."""
    return arcs.touches(known_arcs(spark, data_dir), node_table(spark, data_dir), target)


def correlated_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered candidate arcs whose ends correlate above the cut."""
    n = node_table(spark, data_dir)
    return arcs.correlated_arcs(arcs.candidate_arcs(n), features.abs_correlation(spark, data_dir), CORRELATION_CUT)


def constraints_from(spark: SparkSession, data_dir: str, correlations: DataFrame) -> DataFrame:
    n = node_table(spark, data_dir)
    valid = arcs.valid_arcs(common.table(spark, data_dir, "arc_rules"), n)
    return arcs.constraints(n, correlations, valid, WINDOW, CORRELATION_CUT, forbid_within_layer=True)


def arc_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required and forbidden arcs from time order, correlation and the analyst lists."""
    return constraints_from(spark, data_dir, features.abs_correlation(spark, data_dir))


def arc_constraints_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same constraints, correlating the binned training windows' label codes."""
    return constraints_from(spark, data_dir, features.binned_abs_correlation(spark, data_dir))


# -- reference SQL (DuckDB, input tables registered as views under their names) ----

# The network's nodes for two-year windows.
NODE_LAYERS_SQL = """
SELECT concat(kpi_code, '_', l) AS node, kpi_code AS variable, CAST(l AS INTEGER) AS layer, kpi_role AS kind
FROM kpi_catalog, (SELECT unnest([1, 2]) AS l) WHERE kpi_role = 'dynamic'
UNION ALL
SELECT kpi_code, kpi_code, 0, kpi_role FROM kpi_catalog WHERE kpi_role <> 'dynamic'
"""

_NODES = f"nodes AS ({NODE_LAYERS_SQL}), dyn AS (SELECT * FROM nodes WHERE kind = 'dynamic'), sta AS (SELECT * FROM nodes WHERE kind <> 'dynamic')"

# Arcs allowed by time order.
CANDIDATE_ARCS_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a JOIN dyn b ON a.layer < b.layer
UNION SELECT a.node, b.node FROM sta a, dyn b
"""

# Each indicator's arc from its earlier to its later year.
PERSISTENCE_ARCS_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a JOIN dyn b ON a.variable = b.variable AND a.layer < b.layer
"""

# All ordered pairs inside the earlier layer.
WITHIN_LAYER_ARCS_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a JOIN dyn b ON a.layer = b.layer AND a.layer < 2
"""

# Arcs running backwards in time.
BACKWARD_ARCS_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a JOIN dyn b ON a.layer > b.layer
"""

# Arcs into a static attribute.
INTO_STATIC_ARCS_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a, sta b
"""

# Backward arcs plus all pairs inside the first layer.
TEMPORAL_BLACKLIST_SQL = f"""
WITH {_NODES}
SELECT a.node AS src, b.node AS dst FROM dyn a JOIN dyn b ON a.layer > b.layer
UNION SELECT a.node, b.node FROM dyn a JOIN dyn b ON a.layer = 1 AND b.layer = 1
"""

# The analyst lists, cleaned.
VALID_ARCS_SQL = f"""
WITH {_NODES}
SELECT DISTINCT list_name, src, dst FROM arc_rules
WHERE list_name IN ('whitelist', 'blacklist') AND src <> dst
  AND src IN (SELECT node FROM nodes) AND dst IN (SELECT node FROM nodes)
"""

# Every ordered pair except the whitelist.
ARC_COMPLEMENT_SQL = f"""
WITH {_NODES}, valid AS ({VALID_ARCS_SQL.replace("WITH " + _NODES, "")})
SELECT a.node AS src, b.node AS dst FROM nodes a, nodes b
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.list_name = 'whitelist' AND v.src = a.node AND v.dst = b.node)
"""

# The known structure expanded to node arcs, with the persistence arcs.
KNOWN_STRUCTURE_ARCS_SQL = f"""
WITH {_NODES},
known AS (SELECT DISTINCT src AS a, dst AS b FROM arc_rules WHERE list_name = 'known'
          AND src IN (SELECT variable FROM dyn) AND dst IN (SELECT variable FROM dyn))
SELECT x.node AS src, y.node AS dst FROM known k JOIN dyn x ON x.variable = k.a JOIN dyn y ON y.variable = k.b
WHERE (x.layer < y.layer OR (x.layer = 2 AND y.layer = 2)) AND x.node <> y.node
UNION SELECT a.node, b.node FROM dyn a JOIN dyn b ON a.variable = b.variable AND a.layer < b.layer
"""

# Known-structure arcs touching the variable kpi_03.
TARGET_SUBGRAPH_SQL = f"""
WITH arcs AS ({KNOWN_STRUCTURE_ARCS_SQL})
SELECT src, dst FROM arcs WHERE src IN ('kpi_03_1', 'kpi_03_2') OR dst IN ('kpi_03_1', 'kpi_03_2')
"""
