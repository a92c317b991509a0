"""The command line: study a table, audit a folder of CSV files, or load one into Parquet."""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

from tableloupe.functions.columns import get_column_type
from tableloupe.sources import csv_audit
from tableloupe.sources.csv_folder import CsvFolder
from tableloupe.study import FolderStudy, Study, StudyPlan

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input or options, print a one-line error and return exit status 1."""
    options = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("tableloupe")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except (
        FileNotFoundError,
        ValueError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        print(f"tableloupe: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableloupe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", help="folder of CSV files")
        subparser.add_argument(
            "--pattern",
            default="*.csv",
            help="which files to read (default: %(default)s)",
        )
        return subparser

    study = add_command(
        "study",
        _study,
        "gaps, histogram, correlations, box plot, selected rows and group means",
    )
    study.add_argument(
        "--parquet", action="store_true", help="the source is a Parquet table instead"
    )
    study.add_argument("--target", required=True, help="the numeric column to study")
    study.add_argument(
        "--box-by", required=True, help="the column whose values each get a box plot"
    )
    study.add_argument(
        "--mean-by", required=True, help="the column whose values each get means"
    )
    study.add_argument(
        "--above",
        required=True,
        type=float,
        help="list the rows whose target exceeds this",
    )
    study.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help="and that match this",
    )
    study.add_argument(
        "--bins",
        type=int,
        default=60,
        help="number of histogram bins (default: %(default)s)",
    )
    study.add_argument(
        "--output",
        help="write the results to this folder as Parquet instead of printing them",
    )

    add_command(
        "audit",
        _audit,
        "header layouts, copies, types, type conflicts and gaps of the files",
    )

    load = add_command("load", _load, "stack the files into one typed Parquet table")
    load.add_argument("output", help="the Parquet table to create")
    return parser


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.parquet:
        df = spark.read.parquet(options.source)
        study = Study(df, _build_study_plan(options, df))
    else:
        folder = CsvFolder(spark, options.source, options.pattern)
        study = FolderStudy(folder, _build_study_plan(options, folder.load()))
    if options.output:
        study.write(options.output)
    else:
        _print_results(study.results())


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    folder = CsvFolder(spark, options.source, options.pattern)
    audits = (
        csv_audit.header_layouts,
        csv_audit.copied_files,
        csv_audit.inferred_types,
        csv_audit.type_conflicts,
        csv_audit.missing_report,
        csv_audit.gap_spellings,
    )
    _print_results({audit.__name__: audit(folder) for audit in audits})


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    folder = CsvFolder(spark, options.source, options.pattern)
    folder.load().write.parquet(options.output)
    print(
        f"Wrote {folder.profile.n_rows} rows and {len(folder.profile.columns)} columns to {options.output}"
    )


def _build_study_plan(options: argparse.Namespace, df: DataFrame) -> StudyPlan:
    filters = {}
    for condition in options.where:
        name, separator, raw_value = condition.partition("=")
        if not separator:
            raise ValueError(f"--where takes COLUMN=VALUE, not {condition!r}")
        filters[name] = _parse_value(raw_value, get_column_type(df, name))
    return StudyPlan(
        options.target,
        options.box_by,
        options.mean_by,
        options.above,
        filters,
        options.bins,
    )


def _parse_value(raw_value: str, data_type: DataType) -> str | float | bool:
    if isinstance(data_type, BooleanType):
        return {"true": True, "false": False}.get(raw_value.lower(), raw_value)
    if isinstance(data_type, NumericType):
        return (
            int(raw_value) if isinstance(data_type, IntegralType) else float(raw_value)
        )
    return raw_value


def _print_results(results: Mapping[str, DataFrame]) -> None:
    for name, result_df in results.items():
        print(name.replace("_", " ").capitalize())
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
