"""Analyst job: reads CSV files with arbitrary string ids and writes location, user and overall KPIs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.fields import parse_field
from fleetledger.kpis import daily, locations, users, vehicles
from fleetledger.plans.exchange import export, format_preview
from fleetledger.session import run_concurrently
from fleetledger.sources.formats import force_evaluation
from fleetledger.sources.schemas import ID_FIELDS, MASTER_TABLES, RENTAL_FIELDS, SCHEMAS
from fleetledger.sources.scratch import materialize
from fleetledger.sources.tables import Delivery, require_columns

log = logging.getLogger(__name__)

USER_DAY_TABLE = "user_day_kpis"
INPUT_TABLES = ("rental_uploads", *MASTER_TABLES)


def run_analyst_job(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    output_format: str = "csv",
    *,
    header: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite one directory per output table and return the tables, read back from storage, keyed by name.

    Ids and locations remain strings and are compared exactly after trimming, so ``007`` does not match ``7``.
    Unparseable timestamps and amounts become null. A missing column or malformed record in any input fails the job
    before any output is written.
    """
    delivery = replace(delivery, text_ids=True)
    inputs = run_concurrently(
        spark, lambda table: _load_and_scan_table(spark, delivery, table), INPUT_TABLES
    )
    rentals = inputs["rental_uploads"]
    tables = {
        "location_kpis": locations.location_kpis(rentals),
        USER_DAY_TABLE: users.user_day_kpis(rentals),
        "user_day_coverage": users.user_day_coverage(rentals),
        "duration_by_vehicle_type": vehicles.duration_by_vehicle_type(
            rentals, inputs["vehicles"]
        ),
        "avg_transaction_value": daily.overall_kpis(rentals),
        "user_engagement": users.user_figures(rentals),
    }
    outputs = run_concurrently(
        spark,
        lambda name: export(
            tables[name], f"{output_dir}/{name}", output_format, header=header
        ),
        tables,
    )
    log.info(
        "%s covers %d dates and %d users",
        USER_DAY_TABLE,
        *outputs["user_day_coverage"].first(),
    )
    return outputs


def _load_and_scan_table(
    spark: SparkSession, delivery: Delivery, table: str
) -> DataFrame:
    """Load a table, check its columns, log a preview and scan all rows. Rentals are materialized to avoid reparsing."""
    df = delivery.load(spark, table)
    require_columns(
        df, SCHEMAS[table].names if table in MASTER_TABLES else RENTAL_FIELDS, table
    )
    log.info("%s\n%s", delivery.path(table), format_preview(df))
    if table in MASTER_TABLES:
        force_evaluation(df)
        return df
    parsed_cols = {
        name: parse_field(name, dtype)
        for name, dtype in RENTAL_FIELDS.items()
        if name not in ID_FIELDS
    }
    return materialize(df.select(*RENTAL_FIELDS).withColumns(parsed_cols))
