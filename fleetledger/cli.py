"""Command-line interface. Every command takes its paths as arguments, logs progress and exits non-zero on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetledger.plans import (
    analyst,
    consolidation,
    corrections,
    exchange,
    kpi_jobs,
    refresh,
    reports,
    workflow,
)
from fleetledger.quality.landed_files import validate_lines
from fleetledger.registry import all_queries
from fleetledger.session import session_builder
from fleetledger.sources.catalog import describe_tables
from fleetledger.sources.formats import FILE_FORMATS, write_table
from fleetledger.sources.quarantine import write_validated_tables
from fleetledger.sources.schemas import CORE_TABLES, SCHEMAS
from fleetledger.sources.scratch import temporary_scratch
from fleetledger.sources.storage import check_safe_to_overwrite
from fleetledger.sources.tables import (
    Delivery,
    Source,
    land_as_csv,
    read_rentals,
    read_table,
)
from fleetledger.streaming import figures, matching, records, sessions

log = logging.getLogger("fleetledger")

Command = Callable[[SparkSession, argparse.Namespace], None]

KPI_JOBS = {
    "locations": kpi_jobs.run_location_job,
    "users-and-days": kpi_jobs.run_user_transaction_job,
    "users": kpi_jobs.run_user_metrics_job,
    "validated-locations": kpi_jobs.run_validated_location_job,
}

STREAMS = {
    "location-kpis": figures.LocationKpiStream,
    "daily-kpis": figures.DailyKpiStream,
    "user-metrics": figures.UserMetricsStream,
    "vehicle-positions": figures.VehiclePositionStream,
    "return-windows": figures.ReturnWindowStream,
    "validate": records.ValidationStream,
    "deduplicate": records.DeduplicationStream,
    "match-corrections": matching.CorrectionMatchStream,
    "sessions": sessions.SessionStream,
}

_ROWS_SHOWN = 50


def _build_delivery(args: argparse.Namespace) -> Delivery:
    return Delivery(
        args.input,
        args.input_format,
        args.infer_schema,
        args.text_ids,
        args.single_line,
    )


def _build_source(args: argparse.Namespace) -> Source:
    """Treat Parquet input as stored tables unless a read option is set."""
    return (
        args.input
        if _build_delivery(args) == Delivery(args.input, "parquet")
        else _build_delivery(args)
    )


def _show(df: DataFrame) -> None:
    df.show(_ROWS_SHOWN, truncate=False)


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        check_safe_to_overwrite(df.sparkSession, args.output)
        row_count = write_table(df, args.output, args.output_format, header=args.header)
        log.info("%d rows written to %s", row_count, args.output)
    else:
        _show(df)


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write stored tables to a landing directory as CSV files."""
    land_as_csv(spark, args.input, args.output, args.tables)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the columns, row counts and first rows of a delivery."""
    _show(exchange.profile_delivery(spark, _build_delivery(args)))


def _run_kpi_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one KPI job on a delivery."""
    KPI_JOBS[args.name](
        spark,
        _build_delivery(args),
        args.output,
        args.output_format,
        header=args.header,
    )


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the analyst tables from a delivery of uploads whose IDs may be arbitrary strings."""
    analyst.run_analyst_job(
        spark,
        _build_delivery(args),
        args.output,
        args.output_format,
        header=args.header,
    )


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the three rental feeds into one validated table and publish the KPI tables from it."""
    tables = ("rental_transactions", "rental_uploads", "rental_file_lines")
    consolidation.run_consolidation(
        *(read_table(spark, args.input, table) for table in tables), args.output
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run and save the top-k reports over a directory of published KPI tables."""
    _show(reports.run_reports(spark, args.input, args.top))


def _run_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a directory of published KPI tables in a catalog database."""
    _show(
        describe_tables(
            reports.register_kpi_tables(spark, args.input, database=args.database)
        )
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query over a directory of published KPI tables, and show or write its result."""
    reports.register_kpi_tables(spark, args.input)
    _show_or_write(spark.sql(args.statement), args)


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both KPI jobs and the reports; pass the ID of an interrupted run to resume it."""
    _show(workflow.run_workflow(spark, _build_delivery(args), args.output, args.run_id))


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse landed CSV lines into a typed table and quarantine the invalid lines."""
    check_safe_to_overwrite(spark, args.output)
    _, outcomes = write_validated_tables(
        validate_lines(read_table(spark, args.input, "rental_file_lines")), args.output
    )
    log.info("lines written: %s", outcomes)


def _run_merge_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge all records and corrections into the corrected rental table, creating it if needed."""
    table = corrections.CorrectedRentals(
        spark, args.output, id_type=_build_delivery(args).id_type
    )
    table.load(read_rentals(spark, _build_source(args)))
    table.catch_up(read_table(spark, _build_source(args), "rental_corrections"))


def _run_refresh_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the month partitions of the daily location KPI table affected by newly received records."""
    table = refresh.MonthPartitionedKpis(
        spark, args.output, _build_delivery(args).id_type
    )
    table.refresh(
        read_rentals(spark, _build_source(args)), args.load_no, args.received_since
    )


def _run_merge_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of rentals into the stored location KPIs and show the result."""
    table = refresh.IncrementalLocationKpis(
        spark, args.output, _build_delivery(args).id_type
    )
    if not table.merge(
        _build_delivery(args).load(spark, "rental_transactions"), args.batch_id
    ):
        log.info("batch %d has been merged before and is skipped", args.batch_id)
    _show(table.read())


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files in an input directory and show the result, or keep polling it at an interval."""
    job = STREAMS[args.name](spark, _build_source(args), args.output)
    job.run(args.interval)
    _show(job.result())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a directory of stored tables or a delivery, and show or write its result."""
    _show_or_write(all_queries()[args.name](spark, _build_source(args)), args)


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in all_queries().items()
    )


def _delivery_options(
    default_format: str, *, inference: bool = True
) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--input-format", choices=FILE_FORMATS, default=default_format)
    options.set_defaults(infer_schema=False)
    if inference:
        options.add_argument(
            "--infer-schema",
            action="store_true",
            help="guess column types instead of checking them",
        )
    options.add_argument(
        "--text-ids",
        action="store_true",
        help="take ids and locations as text, not as numbers",
    )
    options.add_argument(
        "--single-line",
        action="store_true",
        help="no value has a line break, so files can be split",
    )
    return options


def _format_options(default_format: str, *, header: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--output-format", choices=FILE_FORMATS, default=default_format
    )
    options.add_argument(
        "--header",
        action=argparse.BooleanOptionalAction,
        default=header,
        help="in CSV output",
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetledger", description=__doc__)
    parser.add_argument(
        "--log-file", help="write the log to this file as well as to the console"
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    delivery = _delivery_options("csv")
    output_format = _format_options("parquet", header=True)
    # Incrementally updated tables need the same types in every delivery, which schema inference cannot guarantee.
    incremental_input = _delivery_options("parquet", inference=False)
    output, optional_output = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    output.add_argument("--output", required=True, help="the folder to write to")
    optional_output.add_argument(
        "--output", help="the folder to write to; without it the first rows are shown"
    )

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.add_argument("--input", required=True, help="the folder to read from")
        command.set_defaults(run=handler)
        return command

    add_command("land", _run_land, output).add_argument(
        "--tables", nargs="+", choices=SCHEMAS, default=CORE_TABLES
    )
    add_command("profile", _run_profile, delivery)
    add_command("job", _run_kpi_job, delivery, output, output_format).add_argument(
        "name", choices=KPI_JOBS
    )
    add_command(
        "analyse", _run_analyse, delivery, output, _format_options("csv", header=False)
    )
    add_command("consolidate", _run_consolidate, output)
    add_command("reports", _run_reports).add_argument(
        "--top", type=int, default=5, help="the number of rows per report"
    )
    add_command("register", _run_register).add_argument("--database", required=True)
    add_command("sql", _run_sql, optional_output, output_format).add_argument(
        "statement"
    )
    add_command("workflow", _run_workflow, delivery, output).add_argument("--run-id")
    add_command("ingest", _run_ingest, output)
    add_command("merge-corrections", _run_merge_corrections, incremental_input, output)
    add_command("merge-batch", _run_merge_batch, delivery, output).add_argument(
        "--batch-id", type=int, required=True
    )

    command = add_command(
        "refresh-months", _run_refresh_months, incremental_input, output
    )
    command.add_argument("--load-no", type=int, required=True)
    command.add_argument(
        "--received-since", help="a date or time; without it all months are written"
    )

    command = add_command("stream", _run_stream, incremental_input, output)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--interval", help='for example "5 minutes"')

    command = add_command(
        "query",
        _run_query,
        _delivery_options("parquet"),
        optional_output,
        output_format,
    )
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    command.formatter_class, command.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(logging.INFO)
    try:
        spark = session_builder(
            f"fleetledger {args.command}", web_ui=args.spark_ui
        ).getOrCreate()
        log.info(
            "Spark %s, application %s", spark.version, spark.sparkContext.applicationId
        )
        with temporary_scratch(spark):
            args.run(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
