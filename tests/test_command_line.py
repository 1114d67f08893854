import pytest

from cohortlab.cli import main
from cohortlab.sources.tables import CLINICAL_FIELDS
from tests.made_up import generate_clean_study

OUTPUT_NAMES = (
    "regression_output",
    "svm_output",
    "positive_network",
    "negative_network",
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> dict[str, str]:
    """Write a synthetic study as text files, without using the library's writers, and return the input paths."""
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = generate_clean_study(patients=40, genes=20)
    forms = [
        "\t".join(form.get(name) or "" for name in CLINICAL_FIELDS)
        for form in tables["clinical_raw"]
    ]
    (input_dir / "clinical").write_text(
        "\n".join(["first header", "second header", *forms])
    )
    (input_dir / "sample_map").write_text(
        "".join(f"{row['file']}\t{row['barcode']}\n" for row in tables["sample_map"])
    )
    (input_dir / "expression_folder").mkdir()
    for sample in tables["sample_map"]:
        lines = [
            line for line in tables["expression_raw"] if line["file"] == sample["file"]
        ]
        text = "".join(
            f"{line['gene_key']}\t{line['normalized_count']}\n" for line in lines
        )
        (input_dir / "expression_folder" / sample["file"]).write_text(
            "gene\tcount\n" + text
        )
    return {
        name: str(input_dir / name)
        for name in ("clinical", "sample_map", "expression_folder")
    }


def options(**values) -> list[str]:
    return [f"--{name.replace('_', '-')}={value}" for name, value in values.items()]


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for part_file in output_dir.rglob("part-*")
        for line in part_file.read_text().splitlines()
    ]


def test_study_rerun_overwrites_all_outputs(spark, inputs, tmp_path):
    outputs = {name: tmp_path / name for name in OUTPUT_NAMES}
    for num_genes in (12, 5):
        main(["study", *options(**inputs, **outputs, genes=num_genes)])
    for name in ("regression_output", "svm_output"):
        predictions = [line.split("\t") for line in read_output_lines(outputs[name])]
        assert len(predictions) == 7 and all(
            label in ("0.0", "1.0") and float(score) for label, score in predictions
        )
    node_sections = [
        outputs[name].read_text().split("edgedef>")[0] for name in OUTPUT_NAMES[2:]
    ]
    assert sum(section.count("\n") - 1 for section in node_sections) == 5


def test_study_applies_settings_and_outputs_can_be_evaluated(
    spark, inputs, tmp_path, capsys
):
    outputs = {name: tmp_path / name for name in OUTPUT_NAMES}
    settings = {
        "regularization": 1e6,
        "steps": 1,
        "step_size": 1e-6,
        "edge_threshold": 1,
    }
    main(["study", *options(**inputs, **outputs, **settings)])
    assert all(
        abs(float(line.split("\t")[1])) < 1e-4 for line in read_output_lines(tmp_path)
    )
    assert (
        outputs["positive_network"].read_text().splitlines()[-1].startswith("edgedef>")
    )
    prediction_paths = [str(outputs[name]) for name in OUTPUT_NAMES[:2]]
    main(
        [
            "evaluate",
            "--list",
            "both",
            *prediction_paths,
            *options(output=tmp_path / "out"),
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(f"|both|{source}|" in stdout for source in ("pooled", *OUTPUT_NAMES[:2]))


def test_cross_validate_writes_fold_partitions_that_can_be_evaluated(
    spark, inputs, tmp_path, capsys
):
    stale_partition = tmp_path / "predictions" / "run_id=1" / "fold=9"
    stale_partition.mkdir(parents=True)
    (stale_partition / "part-0").write_text("1.0\t0.5\n")
    experiment_args = [
        "--experiment=regression:4-6",
        "--experiment=svm=0.5:5",
        "--stratified",
    ]
    main(
        [
            "cross-validate",
            *experiment_args,
            *options(**inputs, output=tmp_path, folds=2, genes=3),
        ]
    )
    assert len(list(tmp_path.glob("predictions/run_id=*/fold=*"))) == 4 * 2
    assert len(read_output_lines(tmp_path / "predictions")) == 4 * 40
    for fold_dir in tmp_path.glob("predictions/run_id=*/fold=1"):
        assert (
            sum(line.startswith("1.0") for line in read_output_lines(fold_dir))
            == 17 // 2
        )
    capsys.readouterr()
    main(
        [
            "evaluate",
            *options(
                predictions=tmp_path / "predictions",
                runs=tmp_path / "model_runs.parquet",
            ),
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|regression|default|3|" in stdout and "|svm|C=0.5|1|" in stdout


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("risks", {"risks", "unscored_patients"}),
        ("candidates", {"candidates", "symbols"}),
    ],
)
def test_report_from_text_inputs_overwrites_existing_output(
    spark, inputs, tmp_path, command, tables
):
    spark.range(3).write.parquet(str(tmp_path / command))
    main([command, *options(**inputs, output=tmp_path, genes=4)])
    assert {table_dir.name for table_dir in tmp_path.iterdir()} == tables
    assert (
        spark.read.parquet(str(tmp_path / command)).count()
        == {"risks": 40 * 5, "candidates": 4}[command]
    )
