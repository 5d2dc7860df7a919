"""Query wrappers for the streaming jobs. Each replays stored tables in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.scratch import scratch_dir
from fleetledger.sources.tables import Delivery, Source, as_delivery
from fleetledger.streaming import figures, matching, records, sessions
from fleetledger.streaming.replay import replay


def _create_stream_dirs(spark: SparkSession, source: Source) -> tuple[Delivery, str]:
    """Return a new inbox with the source's ID type and a new output directory."""
    inbox = Delivery(
        scratch_dir(spark, "inbox"), "parquet", text_ids=as_delivery(source).text_ids
    )
    return inbox, scratch_dir(spark, "stream")


def stream_location_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute location KPIs incrementally from the stream of rental records."""
    return replay(
        figures.LocationKpiStream(spark, *_create_stream_dirs(spark, source)), source
    )


def stream_daily_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily KPIs incrementally; late records restate past days."""
    return replay(
        figures.DailyKpiStream(spark, *_create_stream_dirs(spark, source)), source
    )


def stream_user_metrics_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert each user's total spend and average rental duration as rentals arrive."""
    return replay(
        figures.UserMetricsStream(spark, *_create_stream_dirs(spark, source)), source
    )


def stream_vehicle_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Track each vehicle's last known location from out-of-order records."""
    return replay(
        figures.VehiclePositionStream(spark, *_create_stream_dirs(spark, source)),
        source,
    )


def stream_return_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returns and revenue per region over sliding 24-hour windows, excluding late records."""
    return replay(
        figures.ReturnWindowStream(
            spark, *_create_stream_dirs(spark, source), master_dir=source
        ),
        source,
    )


def stream_validate_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Validate rows as they arrive and report the accepted and quarantined rows per upload."""
    return replay(
        records.ValidationStream(spark, *_create_stream_dirs(spark, source)), source
    )


def stream_deduplicate_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate rental records to one row per version, with its first arrival time."""
    return replay(
        records.DeduplicationStream(spark, *_create_stream_dirs(spark, source)), source
    )


def stream_correction_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match corrections to the rental records they amend, keeping unmatched corrections."""
    return replay(
        matching.CorrectionMatchStream(spark, *_create_stream_dirs(spark, source)),
        source,
    )


def stream_user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's rentals; late records can extend or merge sessions."""
    return replay(
        sessions.SessionStream(spark, *_create_stream_dirs(spark, source)), source
    )
