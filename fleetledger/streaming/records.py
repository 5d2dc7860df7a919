"""Record-level streaming jobs: validation and deduplication."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from fleetledger.quality.uploads import acceptance_report, validate_uploads
from fleetledger.sources.batch_table import BatchTable
from fleetledger.sources.quarantine import OUTCOME_COLUMN, ValidatedTables, with_outcome
from fleetledger.sources.schemas import RENTAL_FIELDS, build_schema
from fleetledger.streaming.first_seen import deduplicate_stream
from fleetledger.streaming.job import StreamJob, batch_writer, file_writer


class ValidationStream(StreamJob):
    """Validates uploads as they arrive. Each batch appends to the typed and quarantine tables in a single commit."""

    inputs = ("rental_uploads",)

    @cached_property
    def _checked(self) -> DataFrame:
        return with_outcome(validate_uploads(self.arrivals("rental_uploads")))

    @cached_property
    def screened(self) -> ValidatedTables:
        """The typed table of accepted rows and the quarantine table."""
        return ValidatedTables(
            self.spark, f"{self.output_dir}/screened_uploads", self._checked.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "screened_uploads": file_writer(
                self._checked, self.screened.path
            ).partitionBy(OUTCOME_COLUMN)
        }

    def result(self) -> DataFrame:
        return acceptance_report(self.screened)


class DeduplicationStream(StreamJob):
    """Emits each version of a rental once, with its earliest arrival time, no matter how late duplicates arrive.

    Records with a null ``rental_id`` cannot be deduplicated and are all passed through.
    """

    @cached_property
    def _versions(self) -> BatchTable:
        return self.table(
            "versions", build_schema(**RENTAL_FIELDS, first_received=TimestampNTZType())
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        rentals = self.arrivals().withColumnRenamed("received_at", "first_received")
        has_id = F.col("rental_id").isNotNull()
        versions = deduplicate_stream(
            rentals.filter(has_id),
            RENTAL_FIELDS,
            F.min("first_received").alias("first_received"),
        )
        output_df = versions.unionByName(rentals.filter(~has_id))
        return {"versions": batch_writer(output_df, "update", self._versions.append)}

    def result(self) -> DataFrame:
        return self._versions.read()
