"""The command line: check, split or watch deliveries; build a model, keep it current, publish or name it."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedworks.plans.build import BuildError, append_deliveries, build_model
from deedworks.plans.extracts import write_regional_extracts
from deedworks.plans.names import ModelNames
from deedworks.plans.publish import publish_tables
from deedworks.plans.redraw import apply_cadastre
from deedworks.session import get_spark_session
from deedworks.sources.cadastre import read_cadastre
from deedworks.sources.deliveries import check_folder
from deedworks.sources.filesystem import Folder
from deedworks.sources.lookups import LOOKUPS, initial_lookups, with_editions
from deedworks.sources.store import TableStore
from deedworks.sources.tables import read_tables
from deedworks.streaming.raw_deliveries import RawDeliveries

_INPUTS_HELP = (
    "folder with any of the code lists, property_types and parcel_shapes as <name>.parquet,"
    " new editions of code lists as <name>.csv, and shapes by department in the subfolder cadastre"
)


def read_inputs(spark: SparkSession, input_dir: str | None) -> dict[str, DataFrame]:
    """Load a run's inputs: the default lookup tables, extended or overridden by the tables in ``input_dir``."""
    inputs = initial_lookups(spark)
    if input_dir is None:
        return inputs
    entries = Folder(spark, input_dir).find("{*.parquet,cadastre}")
    if "cadastre" in entries:
        inputs["parcel_shapes"] = read_cadastre(spark, f"{input_dir}/cadastre")
    table_names = [
        name
        for name in (*LOOKUPS, "property_types", "parcel_shapes")
        if f"{name}.parquet" in entries
    ]
    return with_editions(
        inputs | read_tables(spark, input_dir, *table_names), input_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    build = subparsers.add_parser(
        "build", help="build the model of a folder of deliveries"
    )
    append = subparsers.add_parser(
        "append", help="merge a folder of deliveries into a stored model"
    )
    split = subparsers.add_parser(
        "split", help="cut the lines of some departments out of each delivery"
    )
    check = subparsers.add_parser(
        "check", help="write a verdict on each delivery, and fail if any is rejected"
    )
    watch = subparsers.add_parser(
        "watch",
        help="keep a sale table current with the deliveries dropped into a folder",
    )
    for subparser in (build, append, split, check, watch):
        subparser.add_argument(
            "source", help="folder of pipe-delimited .txt deliveries"
        )
        subparser.add_argument("target", help="folder to write to")
    for subparser in (build, append, watch):
        subparser.add_argument("--inputs", help=_INPUTS_HELP)
    build.add_argument(
        "--geometry", action="store_true", help="add the shapes of parcel_shapes"
    )
    build.add_argument(
        "--dissolve",
        action="store_true",
        help="merge each sale's outlines into their true union",
    )
    build.add_argument(
        "--keep-other-departments",
        action="store_true",
        help="replace only the delivered departments",
    )
    split.add_argument(
        "departments", nargs="+", help="department codes, spelled as delivered"
    )
    watch.add_argument(
        "--every",
        help="keep watching, at an interval such as '5 minutes'; by default, catch up once",
    )
    publish = subparsers.add_parser(
        "publish", help="publish a stored model as plain Parquet tables"
    )
    publish.add_argument("source", help="folder of a stored model")
    publish.add_argument(
        "target", help="folder whose subfolder current gets the tables"
    )
    name = subparsers.add_parser(
        "name", help="switch a model's names in the catalog to its latest edition"
    )
    name.add_argument("source", help="folder of a stored model")
    name.add_argument(
        "namespace", help="namespace of the whole tables, and prefix of the others"
    )
    cadastre = subparsers.add_parser(
        "cadastre",
        help="apply some departments of a cadastre edition to a stored model",
    )
    cadastre.add_argument(
        "source", help="folder with one table coddep=<code> per department"
    )
    cadastre.add_argument("target", help="folder of a stored model")
    cadastre.add_argument("departments", nargs="+", help="padded department codes")
    return parser


def _validate_files(spark: SparkSession, source: str, target: str) -> None:
    report_df = check_folder(spark, source).report
    report_df.write.parquet(target)
    if rejected_count := report_df.filter("NOT valid").count():
        raise SystemExit(
            f"{rejected_count} of {report_df.count()} files rejected; the verdicts are in {target}"
        )


def _run_streaming_job(job: RawDeliveries, trigger_interval: str | None) -> None:
    # A running stream is only triggered by non-empty plain files, so ingest the existing backlog first.
    job.catch_up()
    if trigger_interval:
        job.start(processingTime=trigger_interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If a build phase fails, exit with a message naming that phase."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or get_spark_session()
    if args.command == "split":
        write_regional_extracts(
            check_folder(spark, args.source), args.departments, args.target
        )
        return
    if args.command == "check":
        _validate_files(spark, args.source, args.target)
        return
    if args.command == "watch":
        sale_natures = read_inputs(spark, args.inputs)["sale_natures"]
        _run_streaming_job(
            RawDeliveries(spark, args.source, args.target, sale_natures), args.every
        )
        return
    if args.command == "publish":
        publish_tables(TableStore(spark, args.source), args.target)
        return
    if args.command == "name":
        ModelNames(spark, args.source, args.namespace).switch()
        return
    if args.command == "cadastre":
        apply_cadastre(spark, args.source, args.target, args.departments)
        return
    common_args = (spark, args.source, args.target, read_inputs(spark, args.inputs))
    try:
        if args.command == "build":
            build_model(
                *common_args, args.geometry, args.keep_other_departments, args.dissolve
            )
        else:
            append_deliveries(*common_args)
    except BuildError as error:
        raise SystemExit(str(error)) from error


if __name__ == "__main__":
    main()
