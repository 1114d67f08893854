"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from cohortlab.operators import profiles
from cohortlab.plans import scoring


@pytest.fixture
def plan_of(messy, configure, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def explain(query_name: str) -> str:
        messy.query(query_name).explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    configure({"autoBroadcastJoinThreshold": -1})
    return explain


def get_shuffle_keys(plan: str, column_pattern: str) -> list[str]:
    """Return the partitioning keys of each shuffle whose input columns match `column_pattern`, in bottom-up order."""
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (?:\w+\((.*?), \d+\))?", plan
    )
    return [keys for columns, keys in shuffles if re.search(column_pattern, columns)]


def test_gene_selection_scans_once_and_shuffles_packed_rows_once(plan_of):
    plan = plan_of("top_genes")
    assert (
        plan.count(
            "ReadSchema: struct<file:string,gene_key:string,normalized_count:double>"
        )
        == 1
    )
    assert "StringEndsWith(file,genes.normalized_results)" in plan
    assert "field_02" not in plan and "note_text" not in plan
    assert get_shuffle_keys(plan, "expression") == ["file"]
    assert "TakeOrderedAndProject" in plan


def test_marker_auc_shuffles_expression_data_once(plan_of):
    assert get_shuffle_keys(plan_of("gene_auc"), "expression|buf|values") == [
        "gene_id, bucket"
    ]


def test_monthly_selection_shuffles_by_file_once(plan_of):
    assert get_shuffle_keys(plan_of("monthly_top_genes"), "expression") == [
        "delivery_id",
        "file",
    ]


def test_unstaged_files_are_filtered_to_model_genes_before_shuffle(messy, monkeypatch):
    max_fragment_sizes = []

    def spy_pack_lines(lines_df, to_fragments, *args, **kwargs):
        max_fragment_sizes.append(
            to_fragments(lines_df).selectExpr("max(size(gene_id))").first()[0]
        )
        return profiles.pack_lines(lines_df, to_fragments, *args, **kwargs)

    monkeypatch.setattr(scoring, "pack_lines", spy_pack_lines)
    messy.query("unstaged_patient_scores")
    assert max_fragment_sizes[0] <= messy.stated("top_genes").num_rows + 1


@pytest.mark.parametrize("name, order", [("holdout_split", "_digest")])
def test_ranking_windows_are_partitioned_by_bucket(plan_of, name, order):
    partition_keys = re.findall(
        rf"windowspecdefinition\(([^()]*){order} ASC", plan_of(name)
    )
    assert partition_keys and all("bucket" in keys for keys in partition_keys)


@pytest.mark.parametrize("name", ["monthly_top_genes", "network_hub_genes"])
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )
