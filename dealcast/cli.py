"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from dealcast.concurrency import map_concurrently
from dealcast.jobs import JOBS, run_job
from dealcast.operators.lines import filter_latest_upload, union_snapshots
from dealcast.operators.training import filter_scorable_rows, materialize_snapshots
from dealcast.plans.deliveries import ingest_lines
from dealcast.plans.experiments import run_dataset
from dealcast.plans.exports import clean_export_files
from dealcast.plans.predictions import read_training_inputs, write_forecast
from dealcast.schema import STAGE_ALIASES, STAGE_CATALOG, SchemaError, conform_to_schema
from dealcast.session import session_builder
from dealcast.sources import layouts
from dealcast.sources.csv_files import read_snapshots
from dealcast.sources.inbox import read_lines
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import standard_aliases, standard_catalog

_LAYOUTS = {
    "movements": layouts.MOVEMENTS,
    "stages": layouts.STAGES,
    "lines": layouts.SNAPSHOTS,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "experiment" and not (options.export or options.snapshots):
        parser.error("experiment needs --export, --snapshots or both")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dealcast").setLevel(logging.INFO)
    spark = session_builder(f"dealcast {options.command}").getOrCreate()
    try:
        result = options.run(spark, options, OutputFolder(spark, options.output))
    except (SchemaError, AnalysisException, SparkRuntimeException) as error:
        print(f"dealcast: {error}", file=sys.stderr)
        return 1
    except Py4JJavaError as error:
        print(f"dealcast: {error.java_exception.getMessage()}", file=sys.stderr)
        return 1
    if options.show:
        result.show(options.show)
    return 0


def _run_job(
    spark: SparkSession, options: argparse.Namespace, folder: OutputFolder
) -> DataFrame:
    return folder.write(
        "result", run_job(options.job, spark, options.data, folder.root)
    )


def _clean(
    spark: SparkSession, options: argparse.Namespace, folder: OutputFolder
) -> DataFrame:
    if options.aliases:
        aliases = conform_to_schema(
            spark.read.parquet(options.aliases), STAGE_ALIASES, options.aliases
        )
    else:
        aliases = standard_aliases(spark)
    export_paths = options.movements, options.stages
    return clean_export_files(
        *export_paths, aliases, folder, multi_line=not options.single_line
    )


def _ingest(
    spark: SparkSession, options: argparse.Namespace, folder: OutputFolder
) -> DataFrame:
    parsed = ingest_lines(
        read_lines(spark, options.files), _LAYOUTS[options.layout], folder
    )
    return parsed.groupBy("status").count()


def _experiment(
    spark: SparkSession, options: argparse.Namespace, folder: OutputFolder
) -> DataFrame:
    if options.catalog:
        catalog = conform_to_schema(
            spark.read.parquet(options.catalog), STAGE_CATALOG, options.catalog
        )
    else:
        catalog = standard_catalog(spark)
    paths = {"export": options.export, "snapshots": options.snapshots}

    def run_experiment(dataset: str) -> DataFrame:
        lines = read_snapshots(
            spark, paths[dataset], options.null_word, not options.single_line
        )
        return run_dataset(dataset, lines, catalog, folder)

    results = union_snapshots(
        *map_concurrently(spark, run_experiment, filter(paths.get, paths))
    )
    return results.filter("best_auc or best_weighted or best_unweighted")


def _score(
    spark: SparkSession, options: argparse.Namespace, folder: OutputFolder
) -> DataFrame:
    lines, catalog = read_training_inputs(spark, options.data)
    open_deals = filter_scorable_rows(
        materialize_snapshots(filter_latest_upload(lines, lines)), catalog
    )
    return write_forecast(open_deals, OutputFolder(spark, options.models), folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dealcast", description="Forecast revenue from CRM snapshots."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that the run command knows")

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="folder for the results")
    output_args.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    csv_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    csv_args.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so large files may be split between tasks",
    )

    run = commands.add_parser(
        "run", parents=[output_args], help="run a job on Parquet tables"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run.add_argument(
        "--data", required=True, help="folder with the tables, as <name>.parquet"
    )
    run.set_defaults(run=_run_job)

    clean = commands.add_parser(
        "clean", parents=[csv_args], help="clean two raw CRM exports"
    )
    clean.add_argument(
        "--movements", required=True, help="CSV export with the product lines"
    )
    clean.add_argument(
        "--stages", required=True, help="CSV export with the correct stages"
    )
    clean.add_argument(
        "--aliases", help="Parquet table of stage aliases, if not the standard ones"
    )
    clean.set_defaults(run=_clean)

    ingest = commands.add_parser(
        "ingest", parents=[output_args], help="type a folder of mixed CSVs"
    )
    ingest.add_argument(
        "--files", required=True, help="folder with the delivered files"
    )
    ingest.add_argument(
        "--layout", required=True, choices=_LAYOUTS, help="the kind of file"
    )
    ingest.set_defaults(run=_ingest)

    experiment = commands.add_parser(
        "experiment", parents=[csv_args], help="find the best classifiers"
    )
    experiment.add_argument(
        "--export", help="CSV of snapshot lines cleaned from a CRM export"
    )
    experiment.add_argument("--snapshots", help="CSV of a generated snapshot history")
    experiment.add_argument(
        "--catalog", help="Parquet stage catalog, if not the standard one"
    )
    experiment.add_argument(
        "--null-word", help="word that stands for a missing value, such as NA"
    )
    experiment.set_defaults(run=_experiment)

    score = commands.add_parser(
        "score", parents=[output_args], help="forecast with saved models"
    )
    score.add_argument(
        "--models", required=True, help="output folder of score_open_deals"
    )
    score.add_argument(
        "--data", required=True, help="folder with the tables, as <name>.parquet"
    )
    score.set_defaults(run=_score)
    return parser
