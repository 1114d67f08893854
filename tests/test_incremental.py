"""Tests for incremental jobs, covering randomized micro-batches and recovery from a mid-batch failure."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cohortlab.operators.revisions import get_invalid_revisions
from cohortlab.sources.tables import create_local_dataframe, read_table_stream
from cohortlab.streaming.correlation import StreamingCorrelations
from tests.made_up import EXPRESSION_FILE_SUFFIX, table
from tests.support import assert_same_rows


@pytest.fixture
def run_with_a_stop(messy, tmp_path):
    """Return a runner that streams a table in three micro-batches and restarts the job after an injected failure.

    The second batch fails just before or just after its final write, depending on `after_write`.
    """

    def run(
        make_job,
        table_name: str,
        after_write: bool = True,
        after_first_batch=lambda job: None,
    ):
        source_table = pq.read_table(messy.folder / f"{table_name}.parquet")
        (tmp_path / f"{table_name}.parquet").mkdir()
        for batch_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(source_table)), 3)
        ):
            pq.write_table(
                source_table.take(pa.array(row_indices)),
                tmp_path / f"{table_name}.parquet" / f"part-{batch_index}.parquet",
            )
        stream_df = read_table_stream(
            messy.spark, str(tmp_path), table_name, files_per_batch=1
        )

        failing_job = make_job(str(tmp_path / "job"))
        write_results = []

        def fail_on_second_write(write_fn, df):
            write_results.append(
                write_fn(df) if after_write or not write_results else None
            )
            if len(write_results) == 2:
                raise RuntimeError("stopped on purpose")
            after_first_batch(failing_job)

        failing_job.output.upsert = functools.partial(
            fail_on_second_write, failing_job.output.upsert
        )
        failing_job.output.replace = functools.partial(
            fail_on_second_write, failing_job.output.replace
        )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_job.catch_up(stream_df)
        resumed_job = make_job(str(tmp_path / "job"))
        resumed_job.catch_up(stream_df)
        return resumed_job

    return run


def test_streaming_correlations_stay_accurate_after_outlier_is_replaced(
    spark, tmp_path
):
    def make_expression_df(*entries):
        rows = [
            {
                "file": f"{file}{EXPRESSION_FILE_SUFFIX}",
                "gene_key": f"|{gene_id}",
                "normalized_count": value,
            }
            for file, gene_id, value in entries
        ]
        return table(spark, "expression_raw", rows)

    labels_df = create_local_dataframe(
        spark,
        [(f"{file}{EXPRESSION_FILE_SUFFIX}", file // 2) for file in range(3)],
        "file string, label double",
    )
    job = StreamingCorrelations(labels_df, str(tmp_path))
    job.apply_batch(
        make_expression_df(
            (0, 1, 1.0),
            (1, 1, 1e15),
            (2, 1, 3.0),
            (0, 2, 0.1),
            (1, 2, 0.1),
            (2, 2, 7.0),
        ),
        0,
    )
    assert job.output.read().count() == 2
    job.apply_batch(make_expression_df((1, 1, 2.0), (2, 2, 0.1), (0, 1, 50.0)), 1)
    assert_same_rows(job.output.read(), [(1, 3, 3**0.5 / 2, True)])
