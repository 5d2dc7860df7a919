"""Store valid rows in a typed table and rejected rows in a quarantine table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.sources.schemas import RENTAL_FIELDS

OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_outcome(validated: DataFrame) -> DataFrame:
    """Label validated rows as accepted or quarantined before they are written.

    The input has the typed rental fields, a ``reject_reason`` that is null for valid rows, and the original
    text in the ``raw`` struct, which is retained only for rejected rows.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    return validated.withColumns(
        {
            "raw": F.when(is_rejected, F.col("raw")),
            OUTCOME_COLUMN: F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
        }
    )


@dataclass(frozen=True)
class ValidatedTables:
    """The Parquet tables ``outcome=accepted`` and ``outcome=quarantined`` under one path.

    They are filled by a single write, so the text is parsed once and every row lands in exactly one of them even if
    the job is stopped halfway.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def all_rows(self) -> DataFrame:
        """Return the rows of both tables as stored."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def accepted(self) -> DataFrame:
        """Return the typed rows that passed validation."""
        return self._with_outcome(ACCEPTED).drop("raw", "reject_reason")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their original text and reject reason."""
        rejected = self._with_outcome(QUARANTINED).drop(*RENTAL_FIELDS)
        return rejected.select(
            *rejected.drop("raw", "reject_reason").columns, "raw.*", "reject_reason"
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return (
            self.all_rows()
            .filter(F.col(OUTCOME_COLUMN) == outcome)
            .drop(OUTCOME_COLUMN)
        )


def write_validated_tables(
    validated: DataFrame, path: str
) -> tuple[ValidatedTables, dict[str, int]]:
    """Overwrite the accepted and quarantine tables, and return them with the row count for each outcome."""
    observation = Observation()
    counts = (
        F.count_if(F.col(OUTCOME_COLUMN) == outcome).alias(outcome)
        for outcome in (ACCEPTED, QUARANTINED)
    )
    df = with_outcome(validated).observe(observation, *counts)
    # Use static overwrite so a run with no rejected rows still clears the previous run's quarantine partition.
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        OUTCOME_COLUMN
    ).parquet(path)
    return ValidatedTables(validated.sparkSession, path, df.schema), observation.get
