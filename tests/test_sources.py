"""Tests for the text format readers and writers, using hand-written files with synthetic data."""

import gzip

import pytest

from cohortlab.operators.expression import get_valid_lines
from cohortlab.plans.evaluation import report_prediction_files
from cohortlab.sources.expression_folder import (
    read_expression_folder,
    write_expression_folder,
)
from cohortlab.sources.filesystem import PathError
from tests.made_up import (
    SPECIAL_CHARACTER_FILE_NAMES,
    EXPRESSION_FILE_SUFFIX,
    UNWRITABLE_FILE_NAMES,
    table,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("subfolder", ["sub", "lab=north"])
def test_reads_only_top_level_gene_files(spark, tmp_path, subfolder):
    folder = tmp_path / "my data+{é}"
    gene_files = [
        name + EXPRESSION_FILE_SUFFIX for name in SPECIAL_CHARACTER_FILE_NAMES
    ]
    for name in [
        *gene_files,
        "x.isoforms.normalized_results",
        f"{subfolder}/x{EXPRESSION_FILE_SUFFIX}",
        f"dir{EXPRESSION_FILE_SUFFIX}/x{EXPRESSION_FILE_SUFFIX}",
    ]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            'HEADER|1\t1\n?|100\t5000\textra\nNOPIPE\t1\n"A|2\tmany\nB|3\n'
        )
    lines_df = get_valid_lines(read_expression_folder(spark, str(folder)))
    assert_same_rows(lines_df, [(name, 100, 0.5) for name in gene_files])


def test_reads_folder_when_startup_config_is_set_on_existing_session(spark, tmp_path):
    session = spark.newSession()
    # Mimic how ``getOrCreate`` applies builder options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    (tmp_path / f"x{EXPRESSION_FILE_SUFFIX}").write_text(
        "gene_id\tnormalized_count\nA|7\t5000\n"
    )
    assert_same_rows(
        get_valid_lines(read_expression_folder(session, str(tmp_path))),
        [(f"x{EXPRESSION_FILE_SUFFIX}", 7, 0.5)],
    )


def test_expression_writer_does_not_write_outside_output_folder(spark, tmp_path):
    file_names = ["a.gz", "a.gz", "sub/dir/b", *UNWRITABLE_FILE_NAMES]
    records = [
        {"file": name, "gene_key": "A\t|1", "normalized_count": 0.1 + 0.2}
        for name in file_names
    ]
    assert (
        write_expression_folder(
            table(spark, "expression_raw", records), str(tmp_path / "out")
        )
        == 3
    )
    with pytest.raises(PathError, match="not empty"):
        write_expression_folder(
            table(spark, "expression_raw", records[:1]), str(tmp_path / "out")
        )
    written_paths = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written_paths == {"out/a.gz", "out/sub/dir/b", "out/plain"}
    assert (
        tmp_path / "out/a.gz"
    ).read_text() == "gene_id\tnormalized_count\n" + "A |1\t0.30000000000000004\n" * 2


def test_prediction_report_handles_files_and_folders_with_special_characters(
    spark, tmp_path
):
    file_names = [*SPECIAL_CHARACTER_FILE_NAMES, "folder=1/part-0"]
    for name in [*file_names, "folder=1/_SUCCESS"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("1\t0.9\n\t\n0\t0.2\n")
    (tmp_path / "low").write_text("1\t0.1\n")
    (tmp_path / "empty").touch()
    sources = [name.partition("/")[0] for name in file_names]
    source_lists = {"odd": sources, "mixed": ["a b", "low", "empty", "low"]}
    source_lists = {
        name: [str(tmp_path / source) for source in source_names]
        for name, source_names in source_lists.items()
    }
    with pytest.raises(PathError, match="absent"):
        report_prediction_files(
            spark,
            source_lists | {"typo": [str(tmp_path / "absent")]},
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()

    expected = [("odd", source, 1, 1, 1, 0.5, 1.0) for source in sources] + [
        ("odd", "pooled", 13, 13, 13, 0.5, 1.0)
    ]
    expected += [
        ("mixed", "a b", 1, 1, 1, 0.5, 1.0),
        ("mixed", "low", 1, 0, 0, 1.0, None),
    ]
    expected += [
        ("mixed", "empty", 0, 0, 0, None, None),
        ("mixed", "pooled", 2, 1, 1, 2 / 3, 0.5),
    ]
    assert_same_rows(
        report_prediction_files(spark, source_lists, str(tmp_path / "out")), expected
    )
    assert spark.read.parquet(str(tmp_path / "out" / "roc_curves")).count() == 2 + 3


def test_small_gene_files_share_partitions_regardless_of_session_open_cost(
    spark, tmp_path
):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    expected = [
        (f"{i}{EXPRESSION_FILE_SUFFIX}", "|1", float(i))
        for i in range(100 * parallelism)
    ]
    for name, gene_key, count in expected:
        (tmp_path / name).write_text(
            f"gene_id\tnormalized_count\n{gene_key}\t{count}\n"
        )
    lines_df = read_expression_folder(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() <= parallelism + 1
    assert (
        lines_df.sparkSession is session
        and session.conf.get("spark.sql.files.openCostInBytes") == "4m"
    )
    assert_same_rows(lines_df, expected)
