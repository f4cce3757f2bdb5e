"""Feature jobs: windows, scaling, dictionaries, bins and column summaries.

The training windows are the complete two-year windows of the corrected panel.
Where a job needs them twice (fit, then apply) it writes them once to the shared
checkpoint folder so the panel is not rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import binning, encoding, moments, quantiles, scaling, stats
from ..operators import windows as win
from ..session import stage
from ..sources import csv_io
from . import common, ingest

SPEC = common.SPEC


def training_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete windows, staged in the checkpoint folder: they feed several fits and projections."""
    return stage(common.complete_windows(spark, data_dir), "complete_windows")


def scoring_base(spark: SparkSession, data_dir: str, nodes: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(all reports, complete windows) from one staged build of the windows.

    With ``nodes``, only these are stored beside the reports' keys.
    """
    built = common.all_windows(spark, data_dir)
    if nodes is not None:
        built = built.select("report_id", SPEC.entity, "window_start", *nodes, win.COMPLETE)
    return win.split(stage(built, "windows"))


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's two-year reports, one per start year, gaps kept as nulls."""
    return common.report_windows(spark, data_dir)


def complete_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete two-year windows training uses, statics from the earlier year."""
    return common.complete_windows(spark, data_dir)


def window_normalizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-node mean, min, sample sd and max over the complete windows."""
    return scaling.fit(common.complete_windows(spark, data_dir), SPEC.numeric_nodes)


def sector_dictionary(windows: DataFrame) -> DataFrame:
    return encoding.fit_levels(windows, "sector_code")


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector codes of the complete windows numbered 1.. in byte order of the text."""
    return sector_dictionary(common.complete_windows(spark, data_dir))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled training table; writes it with its normalizers and dictionary."""
    base = training_base(spark, data_dir)
    fitted = scaling.as_dict(scaling.fit(base, SPEC.numeric_nodes))
    store = common.run_store(spark, "training_windows")
    store.write("normalizers", scaling.to_frame(spark, fitted))
    store.write("sector_dictionary", sector_dictionary(base))
    store.write("training_windows", scaling.apply(base, fitted, scaling.MIN_MAX))
    return store.read("training_windows")


def scaled_training(spark: SparkSession, data_dir: str, method: str = scaling.MIN_MAX) -> tuple[DataFrame, dict]:
    base = training_base(spark, data_dir)
    fitted = scaling.as_dict(scaling.fit(base, SPEC.numeric_nodes))
    return scaling.apply(base, fitted, method), fitted


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete windows standardised per node with the stored mean and sd."""
    return scaled_training(spark, data_dir, scaling.STANDARD)[0]


def scale_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete windows mean-normalised per node."""
    return scaled_training(spark, data_dir, scaling.MEAN)[0]


def scoring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report scaled with the statistics fitted on the training windows."""
    reports, complete = scoring_base(spark, data_dir)
    fitted = scaling.as_dict(scaling.fit(complete, SPEC.numeric_nodes))
    return scaling.apply(reports, fitted, scaling.MIN_MAX)


# -- bins ------------------------------------------------------------------------


def fitted_bins(complete: DataFrame) -> dict[str, binning.Bins]:
    return binning.as_dict(binning.fit(complete, SPEC.numeric_nodes))


def binned_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete windows labelled with sign labels and quantile bins; writes the breaks."""
    base = training_base(spark, data_dir)
    breaks = binning.fit(base, SPEC.numeric_nodes)
    store = common.run_store(spark, "binned_training_windows")
    store.write("breaks", breaks)
    bins = binning.as_dict(store.read("breaks"))
    return binning.apply(base, bins)


def binned_scoring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report labelled with the bins fitted on the training windows."""
    reports, complete = scoring_base(spark, data_dir)
    return binning.apply(reports, fitted_bins(complete))


def bin_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign label of each report's yearly indicator values, one row per report and node."""
    reports = common.report_windows(spark, data_dir)
    long = binning.long_values(reports, SPEC.dynamic_nodes, keep=["report_id"])
    return long.select("report_id", "node", binning.sign_label(F.col("value")).alias("label"))


def level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of training windows in each bin label, per node."""
    base = training_base(spark, data_dir)
    binned = binning.apply(base, fitted_bins(base))
    items = [F.struct(F.lit(n).alias("node"), F.col(n).alias("label")) for n in SPEC.numeric_nodes]
    long = binned.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    return stats.level_shares(long, SPEC.numeric_nodes, binning.LEVELS)


def mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's mean with 85% and 95% t-interval half-widths."""
    return stats.mean_intervals(common.complete_windows(spark, data_dir), SPEC.numeric_nodes)


def drop_dominated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes in which zeros make up half the rows or more."""
    return stats.dominated(common.complete_windows(spark, data_dir), SPEC.numeric_nodes, 0.0, 0.5)


def coded_training(base: DataFrame) -> DataFrame:
    """Complete windows with the sector replaced by its dictionary code."""
    return encoding.encode(base, sector_dictionary(base), ["sector_code"])


def abs_correlation_of(complete: DataFrame) -> DataFrame:
    """Absolute Pearson correlation of every pair of nodes of the complete windows,
    the sector coded by its dictionary."""
    m = moments.compute(coded_training(complete), SPEC.nodes)[0]
    return stats.correlation_frame(complete.sparkSession, m)


def abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of the network's nodes."""
    return abs_correlation_of(common.complete_windows(spark, data_dir))


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep-first cut of numeric nodes correlated above 0.9 with an earlier kept one."""
    m = moments.compute(common.complete_windows(spark, data_dir), SPEC.numeric_nodes)[0]
    return spark.createDataFrame(stats.keep_first(m, SPEC.numeric_nodes, 0.9), "node STRING, kept BOOLEAN")


def label_codes(binned: DataFrame, nodes: list[str]) -> DataFrame:
    """Each node's labels as the dense rank of the label text within that node."""
    dictionary = encoding.fit_dense_codes(binned, nodes)
    return encoding.encode_labels(binned, encoding.collect(dictionary))


def binned_codes(base: DataFrame) -> DataFrame:
    """Complete windows binned, each node's labels coded by dense rank of their text,
    the sector by its dictionary: the discrete training table."""
    coded = label_codes(binning.apply(base.select(*SPEC.nodes), fitted_bins(base)), SPEC.numeric_nodes)
    return encoding.encode(coded, sector_dictionary(base), ["sector_code"])


def binned_abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute correlation of every node pair over the binned training windows:
    labels coded by dense rank of their text per node, the sector by its dictionary."""
    m = moments.compute(binned_codes(training_base(spark, data_dir)), SPEC.nodes)[0]
    return stats.correlation_frame(spark, m)


def drop_correlated_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keep-first cut on the binned nodes' label codes."""
    base = training_base(spark, data_dir)
    coded = label_codes(binning.apply(base.select(*SPEC.numeric_nodes), fitted_bins(base)), SPEC.numeric_nodes)
    m = moments.compute(coded, SPEC.numeric_nodes)[0]
    return spark.createDataFrame(stats.keep_first(m, SPEC.numeric_nodes, 0.9), "node STRING, kept BOOLEAN")


# -- sector peers ----------------------------------------------------------------

PEER_PROBS = (0.0, 0.05, 0.95, 1.0)


def peer_values(complete: DataFrame) -> DataFrame:
    return binning.long_values(
        complete.where(F.col("sector_code").isNotNull()), SPEC.last_layer_nodes, keep=["sector_code"]
    )


def sector_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed quantiles of every later-year indicator within each sector (exact)."""
    q = quantiles.exact(peer_values(common.complete_windows(spark, data_dir)), ["sector_code", "node"], "value", PEER_PROBS)
    return q.select("sector_code", "node", "n", "quantiles")


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector peer quantiles from bounded sketches, for very large sectors."""
    return quantiles.approximate(
        peer_values(common.complete_windows(spark, data_dir)), ["sector_code", "node"], "value", PEER_PROBS, 0.001
    )


# -- CSV round trip --------------------------------------------------------------


def binned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the binned training table as headed CSV and read it back."""
    binned = binned_training_windows(spark, data_dir)
    schema = T.StructType(
        [T.StructField(c, T.IntegerType() if c == "window_start" else T.StringType()) for c in binned.columns]
    )
    store = common.run_store(spark, "binned_csv_export")
    store.write("binned_training_windows", binned, fmt="csv", options=csv_io.WRITE_OPTIONS)
    return csv_io.read(spark, store.read_path("binned_training_windows"), schema)


# -- reference SQL (DuckDB, input tables registered as views under their names) ----

_KPIS = tuple(f"kpi_{i:02d}" for i in range(1, 17))
_LAYER_COLUMNS = ",\n       ".join(f"a.{k} AS {k}_1, b.{k} AS {k}_2" for k in _KPIS)
_VALUES = _KPIS + ("company_age", "charter_capital", "sector_code")
_ALL_PRESENT = " AND ".join(f"a.{c} IS NOT NULL AND b.{c} IS NOT NULL" for c in _VALUES)
_WINDOW_SELECT = f"""
SELECT concat(g.s, '_', g.s + 1, '_', g.tax_id) AS report_id, g.tax_id, g.s AS window_start,
       {_LAYER_COLUMNS},
       a.company_age, a.charter_capital, a.sector_code"""
_WINDOW_FROM = f"""
FROM (SELECT tax_id, s FROM (SELECT DISTINCT tax_id FROM panel) e, (SELECT unnest(range(2015, 2023)) AS s) y) g
LEFT JOIN panel a ON a.tax_id = g.tax_id AND a.fiscal_year = g.s
LEFT JOIN panel b ON b.tax_id = g.tax_id AND b.fiscal_year = g.s + 1"""

# Every company's two-year reports, gaps kept as nulls.
REPORT_WINDOWS_SQL = f"""
WITH panel AS ({ingest.CORRECTED_PANEL_SQL})
{_WINDOW_SELECT}
{_WINDOW_FROM}
"""

# The complete windows training uses.
COMPLETE_WINDOWS_SQL = f"""
WITH panel AS ({ingest.CORRECTED_PANEL_SQL})
{_WINDOW_SELECT}
{_WINDOW_FROM}
WHERE {_ALL_PRESENT}
"""

_NUMERIC_NODES = tuple(f"{k}_{layer}" for k in _KPIS for layer in (1, 2)) + ("company_age", "charter_capital")
_UNPIVOT_NUMERIC = " UNION ALL ".join(
    f"SELECT '{n}' AS node, {i} AS pos, CAST({n} AS DOUBLE) AS value FROM complete" for i, n in enumerate(_NUMERIC_NODES)
)

# Per-node mean, min, sample sd and max over the complete windows.
WINDOW_NORMALIZERS_SQL = f"""
WITH complete AS ({COMPLETE_WINDOWS_SQL}),
long AS ({_UNPIVOT_NUMERIC})
SELECT node, avg(value) AS mean, min(value) AS min, stddev_samp(value) AS sd, max(value) AS max
FROM long GROUP BY node, pos ORDER BY pos
"""

# The sector dictionary: codes numbered in byte order of the text.
ENCODE_LEVELS_SQL = f"""
WITH complete AS ({COMPLETE_WINDOWS_SQL})
SELECT 'sector_code' AS node, sector_code AS level, CAST(row_number() OVER (ORDER BY sector_code) AS INTEGER) AS code
FROM (SELECT DISTINCT sector_code FROM complete WHERE sector_code IS NOT NULL)
"""

_DYNAMIC_NODES = tuple(f"{k}_{layer}" for k in _KPIS for layer in (1, 2))
_UNPIVOT_REPORTS = " UNION ALL ".join(f"SELECT report_id, '{n}' AS node, {n} AS value FROM reports" for n in _DYNAMIC_NODES)

# Sign label of every report's yearly indicator values.
BIN_SIGN_SQL = f"""
WITH reports AS ({REPORT_WINDOWS_SQL})
SELECT report_id, node,
       CASE WHEN value IS NULL THEN 'NAA' WHEN value < 0 THEN 'NEG' WHEN value = 0 THEN 'ZER' ELSE 'POS' END AS label
FROM ({_UNPIVOT_REPORTS})
"""

# Share of zeros per numeric node.
DROP_DOMINATED_SQL = f"""
WITH complete AS ({COMPLETE_WINDOWS_SQL}),
long AS ({_UNPIVOT_NUMERIC})
SELECT node, avg(CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(CASE WHEN value = 0 THEN 1.0 ELSE 0.0 END) >= 0.5 AS dropped
FROM long GROUP BY node, pos ORDER BY pos
"""

_UNPIVOT_PEERS = " UNION ALL ".join(
    f"SELECT sector_code, '{k}_2' AS node, {k}_2 AS value FROM complete WHERE sector_code IS NOT NULL" for k in _KPIS
)

# Observed type-7 quantiles of every later-year indicator per sector.
SECTOR_PEER_QUANTILES_SQL = f"""
WITH complete AS ({COMPLETE_WINDOWS_SQL})
SELECT sector_code, node, count(*) AS n, quantile_cont(value, [0.0, 0.05, 0.95, 1.0]) AS quantiles
FROM ({_UNPIVOT_PEERS}) GROUP BY sector_code, node
"""
