"""Helpers to run Spark queries and their reference SQL on the same tables and compare the results."""

import functools
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortlab.queries.catalogue import QUERIES
from cohortlab.queries.statements import load_statement
from cohortlab.sources.tables import SCHEMAS, read_table


def get_test_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._database = duckdb.connect()
        for table_name in SCHEMAS:
            self._database.read_parquet(
                str(folder / f"{table_name}.parquet")
            ).create_view(table_name)
        self.stated = functools.cache(
            lambda query_name: self._database.sql(
                load_statement(query_name)
            ).to_arrow_table()
        )

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, str(self.folder), table_name)

    def query(self, query_name: str) -> DataFrame:
        return QUERIES[query_name](self.spark, str(self.folder))

    def actual(self, query_name: str, *key_cols: str) -> pd.DataFrame:
        """Return the Spark query result, indexed by the given key columns."""
        return _index_by_key(self.query(query_name).toArrow().to_pandas(), key_cols)

    def expected(self, query_name: str, *key_cols: str) -> pd.DataFrame:
        """Return the reference SQL result, indexed by the given key columns."""
        return _index_by_key(self.stated(query_name).to_pandas(), key_cols)


def _index_by_key(pdf: pd.DataFrame, key_cols: tuple[str, ...]) -> pd.DataFrame:
    return (
        pdf.set_index(list(key_cols), verify_integrity=True).sort_index()
        if key_cols
        else pdf
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list, tolerance=1e-9
) -> None:
    """Assert equal rows and duplicate counts in any order, with floats within tolerance. Columns match by position."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    columns = actual.schema.names
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in expected], actual.schema
        )
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in sorted(columns, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.rename_columns(
        columns
    ).sort_by(sort_keys)
    for name in columns:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert values are equal within tolerance and NaN positions match. Two Series must also have the same index."""
    if isinstance(actual, pd.Series) and isinstance(expected, pd.Series):
        assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), 1e-9, tolerance, strict=True
    )
