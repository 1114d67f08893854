"""The command line: run the study, refresh it, report on it, choose and evaluate models, or run any query."""

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortlab.operators.selection import NUM_SELECTED_GENES
from cohortlab.operators.splits import NUM_FOLDS, SEED
from cohortlab.plans.cross_validation import (
    STUDY_EXPERIMENTS,
    Experiment,
    run_cross_validation,
)
from cohortlab.plans.evaluation import evaluate_predictions, report_prediction_files
from cohortlab.plans.model_selection import select_model
from cohortlab.plans.nonlinear import run_forest_study
from cohortlab.plans.refresh import refresh_study
from cohortlab.plans.reports import report_candidate_genes, report_patient_risks
from cohortlab.plans.study import (
    StudySettings,
    read_text_cohort,
    read_text_inputs,
    run_study,
)
from cohortlab.queries.catalogue import QUERIES
from cohortlab.session import build_session
from cohortlab.sources.filesystem import PathError, validate_paths
from cohortlab.sources.tables import read_table

_TEXT_INPUT_HELP = {
    "clinical": "tab-separated clinical file, or a folder of them",
    "sample_map": "tab-separated map from file names to sample barcodes",
    "expression_folder": "folder with one gene file per sample",
}
_STUDY_OUTPUT_HELP = {
    "regression_output": "folder for the regression's holdout predictions",
    "svm_output": "folder for the SVM's holdout predictions",
    "positive_network": "GDF file for the genes that rise with metastasis",
    "negative_network": "GDF file for the genes that fall with metastasis",
}
_STUDY_SETTING_HELP = {
    "regularization": "regularisation of the SVM",
    "steps": "number of gradient steps of the regression",
    "step_size": "size of the regression's first step",
    "edge_threshold": "magnitude of correlation above which two genes are linked",
}
_REFRESH_TABLES = (
    "clinical_raw",
    "sample_map",
    "expression_raw",
    "clinical_revisions",
    "file_deliveries",
)
_EXPERIMENT_FORMAT = "a model with its seeds, such as regression:1-8 or svm=10:1-5"
_MAX_DISPLAY_ROWS = 100


def _run_study_command(spark: SparkSession, **options) -> None:
    settings = StudySettings(
        **{name: options.pop(name) for name in _STUDY_SETTING_HELP}
    )
    run_study(spark, settings=settings, **options)


def _parse_experiment(text: str) -> Experiment:
    match = re.fullmatch(
        r"(?:regression|svm=([0-9]*\.?[0-9]+)):([0-9]+)(?:-([0-9]+))?", text
    )
    seeds = range(int(match[2]), int(match[3] or match[2]) + 1) if match else ()
    if not seeds:
        raise argparse.ArgumentTypeError(f"expected {_EXPERIMENT_FORMAT}, not {text!r}")
    return Experiment(seeds, match[1] and float(match[1]))


def _run_cross_validate_command(
    spark: SparkSession,
    output: str,
    experiments: list[Experiment] | None,
    folds: int,
    genes: int,
    stratified: bool,
    **inputs: str,
) -> None:
    validate_paths(
        spark, inputs, outputs={"output": output and f"{output}/predictions"}
    )
    cohort = read_text_cohort(spark, **inputs)
    runs = run_cross_validation(
        cohort, output, experiments or STUDY_EXPERIMENTS, folds, genes, stratified
    )
    runs.orderBy("model", "setting", "seed").show(_MAX_DISPLAY_ROWS)


def _run_select_model_command(
    spark: SparkSession, output: str, genes: int, **inputs: str
) -> None:
    validate_paths(
        spark,
        inputs,
        {
            name: output and f"{output}/{name}"
            for name in ("predictions", "model", "holdout")
        },
    )
    select_model(read_text_cohort(spark, **inputs), output, genes=genes).orderBy(
        "candidate", "seed"
    ).show(_MAX_DISPLAY_ROWS)


def _run_candidates_command(
    spark: SparkSession, output: str, genes: int, **inputs: str
) -> None:
    validate_paths(spark, inputs, {"output": output})
    report_candidate_genes(*read_text_inputs(spark, **inputs), output, genes).orderBy(
        "gene_rank"
    ).show(_MAX_DISPLAY_ROWS)


def _run_risks_command(
    spark: SparkSession, output: str, genes: int, **inputs: str
) -> None:
    validate_paths(spark, inputs, {"output": output})
    report = report_patient_risks(*read_text_inputs(spark, **inputs), output, genes)
    report.orderBy(report["score"].desc(), "patient_id", "reason_rank").show(
        _MAX_DISPLAY_ROWS
    )


def _run_forest_command(
    spark: SparkSession, output: str, genes: int, seed: int, **inputs: str
) -> None:
    validate_paths(spark, inputs, {"output": output})
    run_forest_study(
        *read_text_inputs(spark, **inputs), output, seed, genes
    ).comparison.show()


def _run_refresh_command(
    spark: SparkSession, data_dir: str, output: str, genes: int
) -> None:
    validate_paths(
        spark,
        {name: f"{data_dir}/{name}.parquet" for name in _REFRESH_TABLES},
        {"output": output},
    )
    changes = refresh_study(
        *(read_table(spark, data_dir, name) for name in _REFRESH_TABLES), output, genes
    )
    changes.groupBy("kind", "status").count().orderBy("kind", "status").show()


def _run_evaluate_command(
    spark: SparkSession,
    predictions: str | None,
    runs: str | None,
    lists: list[list[str]] | None,
    output: str | None,
) -> None:
    if lists:
        report = report_prediction_files(
            spark, {name: paths for name, *paths in lists}, output
        )
        report.orderBy("list_name", "source").show(_MAX_DISPLAY_ROWS)
        return
    validate_paths(spark, {"predictions": predictions, "runs": runs}, outputs={})
    evaluate_predictions(predictions, spark.read.parquet(runs)).summary.orderBy(
        "model", "setting"
    ).show(_MAX_DISPLAY_ROWS)


def _run_query_command(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, path_help: dict[str, str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=handler)
        for option, help_text in path_help.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=True,
                metavar="PATH",
                help=help_text,
            )
        return subparser

    study_parser = add_command(
        "study",
        _run_study_command,
        "run the whole study from its text inputs",
        _TEXT_INPUT_HELP | _STUDY_OUTPUT_HELP,
    )
    study_parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of the holdout split"
    )
    study_parser.add_argument(
        "--incomplete-report",
        metavar="PATH",
        help="table for the files that lack a selected gene",
    )
    for setting in dataclasses.fields(StudySettings):
        option = f"--{setting.name.replace('_', '-')}"
        study_parser.add_argument(
            option,
            type=setting.type,
            default=setting.default,
            help=_STUDY_SETTING_HELP[setting.name],
        )
    output_help = {"output": "folder for the fold predictions and the run list"}
    cv_parser = add_command(
        "cross-validate",
        _run_cross_validate_command,
        "repeat cross-validation",
        _TEXT_INPUT_HELP | output_help,
    )
    cv_parser.add_argument(
        "--folds", type=int, default=NUM_FOLDS, help="number of folds"
    )
    cv_parser.add_argument(
        "--experiment",
        dest="experiments",
        type=_parse_experiment,
        action="append",
        metavar="RUNS",
        help=_EXPERIMENT_FORMAT,
    )
    cv_parser.add_argument(
        "--stratified", action="store_true", help="keep the class balance in every fold"
    )
    output_help = {
        "output": "folder for the fold predictions, the best model and its holdout predictions"
    }
    select_parser = add_command(
        "select-model",
        _run_select_model_command,
        "choose, save and test the best model",
        _TEXT_INPUT_HELP | output_help,
    )
    report_help = _TEXT_INPUT_HELP | {"output": "folder for the report's tables"}
    candidates_parser = add_command(
        "candidates",
        _run_candidates_command,
        "report the selected genes by name, with their evidence",
        report_help,
    )
    risks_parser = add_command(
        "risks",
        _run_risks_command,
        "report each patient's out-of-sample score and its reasons",
        report_help,
    )
    forest_parser = add_command(
        "forest",
        _run_forest_command,
        "cross-validate random forests on all genes against the regression",
        report_help,
    )
    forest_parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of the forests"
    )
    refresh_help = {
        "data_dir": "folder of the tables",
        "output": "folder for the facts, the four outputs and the changes",
    }
    refresh_parser = add_command(
        "refresh",
        _run_refresh_command,
        "rerun the study after revisions and resent files",
        refresh_help,
    )
    for subparser in (
        study_parser,
        cv_parser,
        select_parser,
        candidates_parser,
        risks_parser,
        forest_parser,
        refresh_parser,
    ):
        subparser.add_argument(
            "--genes",
            type=int,
            default=NUM_SELECTED_GENES,
            help="number of genes to select",
        )

    evaluate_parser = add_command(
        "evaluate",
        _run_evaluate_command,
        "summarise cross-validation runs, or lists of prediction files",
        {},
    )
    input_group = evaluate_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--predictions",
        metavar="PATH",
        help="folder of run_id=<id>/fold=<number> outputs",
    )
    input_group.add_argument(
        "--list",
        dest="lists",
        nargs="+",
        action="append",
        metavar=("NAME", "PATH"),
        help="files or folders to pool",
    )
    evaluate_parser.add_argument(
        "--runs", metavar="PATH", help="Parquet list of the runs, for --predictions"
    )
    evaluate_parser.add_argument(
        "--output", metavar="PATH", help="folder for the pooled ROC curves, for --list"
    )

    query_parser = add_command(
        "query",
        _run_query_command,
        "run one query on Parquet tables",
        {"data_dir": "folder of the tables"},
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result; by default its start is shown",
    )
    add_command("list", None, "list the queries", {})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("job")
    if handler is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        handler(build_session(), **options)
    except PathError as error:
        parser.error(str(error))
