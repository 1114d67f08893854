"""Gene co-expression queries, both among the selected genes and genome-wide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode

from cohortlab.models.module_activity import compute_module_activities
from cohortlab.operators import graph, network
from cohortlab.operators.centrality import compute_path_centralities
from cohortlab.operators.coexpression import (
    coexpression_edges,
    screened_coexpression_edges,
)
from cohortlab.operators.communities import find_communities
from cohortlab.operators.selection import top_genes
from cohortlab.plans.study import export_networks
from cohortlab.queries.inputs import load_matrix, load_profiles, load_samples
from cohortlab.sources.gdf import read_genome_network, write_genome_network
from cohortlab.workspace import materialize, materialize_table, create_work_directory


def gene_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the selected genes across all samples."""
    return network.pair_correlations(load_matrix(spark, data_dir))


def differential_coexpression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairwise correlations of the selected genes between samples with and without metastasis."""
    return network.differential_correlations(load_matrix(spark, data_dir))


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strongly correlated pairs of selected genes whose correlations with metastasis have the same sign."""
    matrix = load_matrix(spark, data_dir)
    return network.network_edges(matrix.selected, network.pair_correlations(matrix))


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected genes with their network, display size and degree."""
    matrix = load_matrix(spark, data_dir)
    edges = network.network_edges(matrix.selected, network.pair_correlations(matrix))
    return network.with_degree(network.network_nodes(matrix.selected), edges)


def network_gdf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the positive and negative networks as GDF files and read their lines back."""
    folder = create_work_directory(spark, "gdf")
    return export_networks(
        load_matrix(spark, data_dir), f"{folder}/positive.gdf", f"{folder}/negative.gdf"
    )


def genome_wide_coexpression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated pairs among all genes, across all gene files."""
    return coexpression_edges(materialize(load_profiles(spark, data_dir)))


def approx_coexpression_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all strongly correlated pairs among all genes by screening candidates on a sketch of the files."""
    return screened_coexpression_edges(
        materialize(load_profiles(spark, data_dir))
    ).drop("n")


def _build_genome_graph(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = profiles.select(explode("gene_id").alias("gene_id")).distinct()
    return materialize_table(nodes), materialize_table(
        coexpression_edges(profiles).drop("n")
    )


def network_hub_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's connectivity and local clustering coefficient in the genome-wide network."""
    return graph.hub_statistics(
        *_build_genome_graph(materialize(load_profiles(spark, data_dir)))
    )


def network_bridge_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path centralities to identify bridge genes in the genome-wide network."""
    return compute_path_centralities(
        *_build_genome_graph(materialize(load_profiles(spark, data_dir)))
    )


def coexpression_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modules (connected components) of the genome-wide network."""
    return graph.find_connected_modules(
        *_build_genome_graph(materialize(load_profiles(spark, data_dir)))
    )


def gene_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the genome-wide network, at a finer granularity than modules."""
    return find_communities(
        materialize_table(genome_wide_coexpression(spark, data_dir))
    )


def genome_network_gdf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the genome-wide network as a GDF file with each gene's community and degree, and read its lines back."""
    nodes, edges = _build_genome_graph(materialize(load_profiles(spark, data_dir)))
    nodes = nodes.join(find_communities(edges), "gene_id", "left").join(
        graph.compute_degrees(edges), "gene_id", "left"
    )
    nodes = nodes.fillna({"degree": 0}).withColumn(
        "community_id", coalesce("community_id", "gene_id")
    )
    path = f"{create_work_directory(spark, 'gdf')}/genome.gdf"
    write_genome_network(nodes, edges, path)
    return read_genome_network(spark, path)


def module_metastasis_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each co-expression module's activity per file and its association with metastasis."""
    profiles = materialize(load_profiles(spark, data_dir))
    return compute_module_activities(
        profiles,
        graph.find_connected_modules(*_build_genome_graph(profiles)),
        load_samples(spark, data_dir),
    )


def metastasis_network_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank further candidates by personalized PageRank on the genome-wide network, seeded with the selected genes."""
    profiles = materialize(load_profiles(spark, data_dir))
    selected = materialize(
        top_genes(
            profiles.join(load_samples(spark, data_dir).select("file", "label"), "file")
        )
    )
    return graph.run_personalized_pagerank(*_build_genome_graph(profiles), selected)
