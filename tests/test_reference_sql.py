"""Queries whose result plain SQL can state, compared with that SQL run in DuckDB."""

import os

import pytest

from panelnet.plans import features, network, selection

from .oracle import assert_same, duck, rows_of

CASES = [
    ("report_windows", features.report_windows, features.REPORT_WINDOWS_SQL, 12),
    ("complete_windows", features.complete_windows, features.COMPLETE_WINDOWS_SQL, 12),
    ("window_normalizers", features.window_normalizers, features.WINDOW_NORMALIZERS_SQL, 9),
    ("encode_levels", features.encode_levels, features.ENCODE_LEVELS_SQL, 12),
    ("bin_sign", features.bin_sign, features.BIN_SIGN_SQL, 12),
    ("drop_dominated", features.drop_dominated, features.DROP_DOMINATED_SQL, 9),
    ("sector_peer_quantiles", features.sector_peer_quantiles, features.SECTOR_PEER_QUANTILES_SQL, 9),
    ("node_layers", network.node_layers, network.NODE_LAYERS_SQL, 12),
    ("candidate_arcs", network.candidate_arcs, network.CANDIDATE_ARCS_SQL, 12),
    ("persistence_arcs", network.persistence_arcs, network.PERSISTENCE_ARCS_SQL, 12),
    ("within_layer_arcs", network.within_layer_arcs, network.WITHIN_LAYER_ARCS_SQL, 12),
    ("backward_arcs", network.backward_arcs, network.BACKWARD_ARCS_SQL, 12),
    ("into_static_arcs", network.into_static_arcs, network.INTO_STATIC_ARCS_SQL, 12),
    ("temporal_blacklist", network.temporal_blacklist, network.TEMPORAL_BLACKLIST_SQL, 12),
    ("valid_arcs", network.valid_arcs, network.VALID_ARCS_SQL, 12),
    ("arc_complement", network.arc_complement, network.ARC_COMPLEMENT_SQL, 12),
    ("known_structure_arcs", network.known_structure_arcs, network.KNOWN_STRUCTURE_ARCS_SQL, 12),
    ("target_subgraph", network.target_subgraph, network.TARGET_SUBGRAPH_SQL, 12),
    ("reports_in_ranges", selection.reports_in_ranges, selection.REPORTS_IN_RANGES_SQL, 12),
    ("reports_near_values", selection.reports_near_values, selection.REPORTS_NEAR_VALUES_SQL, 12),
]


@pytest.mark.parametrize("name,query,sql,digits", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, sql, digits, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables are absent")
    got = query(spark, data_dir)
    names, expected = duck(data_dir, sql)
    assert got.columns == names
    assert_same(rows_of(got), expected, digits)


def test_arc_counts_of_the_catalog(spark, tiny):
    counts = {
        "candidate": network.candidate_arcs(spark, tiny).count(),
        "persistence": network.persistence_arcs(spark, tiny).count(),
        "within": network.within_layer_arcs(spark, tiny).count(),
        "backward": network.backward_arcs(spark, tiny).count(),
        "into_static": network.into_static_arcs(spark, tiny).count(),
        "temporal": network.temporal_blacklist(spark, tiny).count(),
        "nodes": network.node_layers(spark, tiny).count(),
    }
    assert counts == {"candidate": 352, "persistence": 16, "within": 256, "backward": 256,
                      "into_static": 96, "temporal": 512, "nodes": 35}


def test_constraint_examples(spark):
    from panelnet.operators import arcs

    catalog = spark.createDataFrame(
        [("a", "dynamic"), ("b", "dynamic"), ("s", "static_discrete")], "kpi_code STRING, kpi_role STRING"
    )
    n = arcs.nodes(catalog, 2)
    assert arcs.candidate_arcs(n).count() == 8
    no_corr = spark.createDataFrame([], "src STRING, dst STRING, abs_corr DOUBLE")
    no_rules = spark.createDataFrame([], "list_name STRING, src STRING, dst STRING")
    cons = arcs.constraints(n, no_corr, no_rules, 2)
    assert cons.where("kind = 'forbidden'").count() == 10 and cons.where("kind = 'required'").count() == 0
    white = spark.createDataFrame([("whitelist", "a_1", "b_2")], "list_name STRING, src STRING, dst STRING")
    fixed = arcs.constraints(n, no_corr, white, 2, fix_to_whitelist=True)
    # Five nodes: 20 ordered pairs without loops, one of them required.
    assert fixed.where("kind = 'forbidden'").count() == 19
    assert [tuple(r) for r in fixed.where("kind = 'required'").select("src", "dst").collect()] == [("a_1", "b_2")]
