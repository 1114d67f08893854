import pytest

from cohortlab.queries.catalogue import QUERIES
from cohortlab.queries.statements import has_statement
from tests.support import assert_same_rows


def assert_matches_sql(dataset, query_name: str) -> None:
    actual = dataset.query(query_name).toArrow()
    expected = dataset.stated(query_name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(dataset, name):
    assert_matches_sql(dataset, name)


@pytest.mark.parametrize("study", ["empty", "one_class"])
@pytest.mark.parametrize("name", ["top_genes", "gene_auc", "network_gdf_export"])
def test_query_matches_reference_sql_on_empty_and_single_class_studies(
    open_dataset, study, name
):
    assert_matches_sql(open_dataset(study), name)
