"""From raw documents to training sequences: drop what is toxic, repeated or contaminated, redact, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every stage
except the last returns the retained documents with the same columns as its input.

    spark-submit corpus_pipeline.py --input TABLES --output NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetledger.llm.decontamination import drop_contaminated
from fleetledger.llm.near_duplicates import drop_near_duplicates
from fleetledger.llm.packing import assemble_sequences, pack_documents
from fleetledger.llm.personal_data import redact_personal_data
from fleetledger.llm.tables import read_corpus_table
from fleetledger.llm.toxicity import drop_toxic, fit_toxicity_to_reviews
from fleetledger.session import session_builder
from fleetledger.sources.scratch import materialize, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the confirmed toxic examples in ``labels``."""
    return drop_toxic(
        docs, fit_toxicity_to_reviews(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from ``benchmark``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No documents are dropped."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents as chunks of token ids, each with its position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the assembled sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    with temporary_scratch(spark):
        assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
