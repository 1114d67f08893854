"""Tests that compare the approximate, randomised and iterative queries with exact NumPy computations."""

import math

import numpy as np
import pandas as pd
from tests import brute_force
from tests.support import assert_close


def pivot_by_file_and_gene(values: pd.DataFrame) -> pd.DataFrame:
    return values.pivot(index="file", columns="gene_id", values="expression")


def test_gene_false_discovery(dataset):
    correlations = dataset.expected("gene_label_correlation", "gene_id").query("n >= 4")
    with np.errstate(divide="ignore"):
        z_scores = np.arctanh(correlations.r.abs().clip(upper=1)) * np.sqrt(
            correlations.n - 3
        )
    p_values = (z_scores / math.sqrt(2)).map(math.erfc).clip(lower=1e-300).sort_values()
    q_values = (
        (p_values * len(p_values) / np.arange(1, len(p_values) + 1))[::-1]
        .cummin()
        .sort_index()
    )
    actual = dataset.actual("gene_false_discovery", "gene_id")
    assert_close(np.log(actual.p_value), np.log(p_values.sort_index()), 1e-6)
    assert_close(np.log(actual.q_value), np.log(q_values), 1e-6)
    assert list(actual.significant) == list(q_values <= 0.05)


def test_approx_coexpression_edges(dataset):
    actual = dataset.actual("approx_coexpression_edges", "gene_a", "gene_b").weight
    exact = dataset.expected("genome_wide_coexpression", "gene_a", "gene_b").weight
    assert_close(actual, exact[actual.index])
    assert set(exact[exact.abs() >= 0.6].index) <= set(actual.index)


def test_gene_communities(dataset):
    actual = dataset.actual("gene_communities", "gene_id")
    edges = dataset.expected("genome_wide_coexpression")
    community_ids = actual.community_id
    intra_community_edges = [
        (a, b)
        for a, b in zip(edges.gene_a, edges.gene_b)
        if community_ids[a] == community_ids[b]
    ]
    assert community_ids.to_dict() == brute_force.connected_components(
        {*edges.gene_a, *edges.gene_b}, intra_community_edges
    )
    assert_close(
        actual.community_size, community_ids.groupby(community_ids).transform("size")
    )
    if len(edges):
        assert (
            brute_force.modularity(edges, community_ids)
            >= brute_force.greedy_modularity(edges) - 0.005
        )


def test_genome_network_gdf_export(dataset):
    lines = dataset.actual("genome_network_gdf_export", "line_no")
    genes = dataset.expected("network_hub_genes", "gene_id")
    edges = dataset.expected("genome_wide_coexpression")
    assert list(lines.index) == list(range(1, len(lines) + 1))
    assert list(lines.kind) == [
        "header",
        *["node"] * len(genes),
        "header",
        *["edge"] * len(edges),
    ]
    assert lines.header[1] == "nodedef>name Int,community INT,degree INT"
    nodes = lines[lines.kind == "node"].set_index("gene_a")
    endpoint_cols = ["gene_a", "gene_b"]
    assert_close(nodes.degree, genes.degree)
    assert_close(
        lines[lines.kind == "edge"][[*endpoint_cols, "weight"]],
        edges.sort_values(endpoint_cols)[[*endpoint_cols, "weight"]],
    )
    intra_community_edges = [
        (a, b)
        for a, b in zip(edges.gene_a, edges.gene_b)
        if nodes.community_id[a] == nodes.community_id[b]
    ]
    assert nodes.community_id.to_dict() == brute_force.connected_components(
        genes.index, intra_community_edges
    )
