"""Build member-year features from health insurance claims, and predict days in hospital."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardcast.codes import TARGET_YEAR
from wardcast.models.boosting import BoostingSettings
from wardcast.plans.features.matrix import build_matrix
from wardcast.plans.ingest import deliveries
from wardcast.plans.ingest.export import load_export, run_feature_job
from wardcast.plans.ingest.extracts import CsvLayout, load_extracts
from wardcast.plans.ingest.views import VIEWS, run_sql
from wardcast.plans.modelling.training import (
    FULL_MODEL,
    evaluate_matrix,
    run_end_to_end,
    score_with_saved_model,
    train_and_score,
)
from wardcast.plans.registry import QUERIES
from wardcast.session import build_session
from wardcast.sources.file_lines import read_lines
from wardcast.sources.parquet import ParquetTables, write_parquet
from wardcast.streaming.features import (
    ClaimFeaturesStream,
    CleanClaimsStream,
    DrugLabSummaryStream,
)
from wardcast.streaming.feed import CorrectedTotalsStream, DailyIntakeStream
from wardcast.streaming.rescoring import RiskRescoringStream

STREAMS = {
    "clean_claims": CleanClaimsStream,
    "claim_features": ClaimFeaturesStream,
    "drug_lab_summary": DrugLabSummaryStream,
    "corrected_claim_totals": CorrectedTotalsStream,
    "daily_intake": DailyIntakeStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build and save the training matrix from the seven CSV extracts."""
    paths = arguments.input, arguments.output
    result = run_feature_job(
        spark, *paths, arguments.single_csv, _build_csv_layout(arguments)
    )
    print(
        f"{result.matrix_rows} matrix rows, {result.training_rows} exported for training"
    )


def evaluate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the training matrix from the CSV extracts and report the model's held-out error."""
    paths = (arguments.input, arguments.output)
    settings = _settings(arguments)
    run_end_to_end(
        spark, *paths, settings, arguments.single_csv, _build_csv_layout(arguments)
    ).show()


def train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit and save the model on a stored training matrix, and report its held-out error."""
    matrix_df = load_export(spark, arguments.matrix)
    evaluate_matrix(matrix_df, _settings(arguments), f"{arguments.output}/model").show()


def score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write predicted hospital days for the target members, using a saved or newly saved model."""
    staging_dir = f"{arguments.output}/staged"
    tables = load_extracts(
        spark, arguments.input, staging_dir, layout=_build_csv_layout(arguments)
    )
    if arguments.model is None:
        train_and_score(
            build_matrix(tables), arguments.output, _settings(arguments)
        ).show()
    else:
        targets_df = build_matrix(tables, [TARGET_YEAR])
        score_with_saved_model(targets_df, arguments.model, arguments.output).show()


def delivery(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stage claim files with varying headers and quarantine invalid lines."""
    lines_df = read_lines(spark, arguments.input)
    claims_df = deliveries.stage_delivery(
        lines_df, f"{arguments.output}/delivered_claims"
    )
    invalid_df = deliveries.quarantine_invalid_lines(
        lines_df, f"{arguments.output}/rejected_lines"
    )
    print(f"{claims_df.count()} claims staged, {invalid_df.count()} faulty lines")


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables, and show or write its result."""
    query_fn, options = QUERIES[arguments.name], {}
    if arguments.output and "output_dir" in inspect.signature(query_fn).parameters:
        options["output_dir"] = f"{arguments.output}/{arguments.name}_files"
    _show_or_write(
        query_fn(spark, arguments.tables, **options), arguments.output, arguments.name
    )


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL statement against the input tables, the feature matrix and its blocks."""
    result = run_sql(spark, ParquetTables(spark, arguments.tables), arguments.statement)
    _show_or_write(result, arguments.output, "answer")


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Process new Parquet files in INPUT/TABLE, resuming from the last checkpoint."""
    job = STREAMS[arguments.job](spark, arguments.input, arguments.output)
    job.start(arguments.every).awaitTermination()


def rescore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update the target members' predictions from new messages in INPUT/claim_feed."""
    tables = ParquetTables(spark, arguments.tables)
    settings = _settings(arguments)
    job = RiskRescoringStream(
        spark, arguments.input, arguments.output, tables, settings
    )
    job.start(arguments.every).awaitTermination()


def _settings(arguments: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{name: getattr(arguments, name) for name in _MODEL_SETTINGS}
    )


def _build_csv_layout(arguments: argparse.Namespace) -> CsvLayout:
    return CsvLayout(
        multiline=arguments.multiline, staging_partitions=arguments.staging_partitions
    )


def _show_or_write(df: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir is None:
        df.show()
    else:
        write_parquet(df, f"{output_dir}/{name}")


_MODEL_SETTINGS = {
    "trees": "number of trees",
    "max_depth": "levels of splits in a tree",
    "learning_rate": "share of a leaf's mean residual that is added",
    "subsample": "share of the rows that a tree is fitted on",
    "min_leaf_rows": "fewest rows in a leaf",
    "max_bins": "most bins of a feature's known values",
    "seed": "seed of the hold-out split and the subsamples",
}

_MODEL_ARGUMENTS = {
    f"--{name.replace('_', '-')}": {
        "type": type(getattr(FULL_MODEL, name)),
        "default": getattr(FULL_MODEL, name),
        "help": f"{help_text} (default: %(default)s)",
    }
    for name, help_text in _MODEL_SETTINGS.items()
}

_LAYOUT_ARGUMENTS = {
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "--staging-partitions": {
        "type": int,
        "help": "spread each event table over this many tasks",
    },
}

_ARGUMENTS = {
    **_MODEL_ARGUMENTS,
    **_LAYOUT_ARGUMENTS,
    "matrix": {"help": "an exported training_matrix.parquet or training_matrix.csv"},
    "statement": {"help": f"may read {', '.join(VIEWS)}"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "job": {"choices": STREAMS},
    "tables": {"help": "folder that holds each table as NAME.parquet"},
    "input": {"help": "folder to read"},
    "output": {"help": "folder under which results are written"},
    "--output": {
        "help": "folder for the result as Parquet, and for what the job stores"
    },
    "--single-csv": {
        "action": "store_true",
        "help": "export one CSV file rather than parts",
    },
    "--model": {"help": "folder of a saved model to use instead of fitting one"},
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
}

_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]] = {
    build: ("input", "output", "--single-csv", *_LAYOUT_ARGUMENTS),
    evaluate: (
        "input",
        "output",
        "--single-csv",
        *_LAYOUT_ARGUMENTS,
        *_MODEL_ARGUMENTS,
    ),
    train: ("matrix", "output", *_MODEL_ARGUMENTS),
    score: ("input", "output", "--model", *_LAYOUT_ARGUMENTS, *_MODEL_ARGUMENTS),
    delivery: ("input", "output"),
    query: ("name", "tables", "--output"),
    sql: ("statement", "tables", "--output"),
    stream: ("job", "input", "output", "--every"),
    rescore: ("tables", "input", "output", "--every", *_MODEL_ARGUMENTS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    return parser
