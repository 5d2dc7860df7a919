"""Queries that run the corpus operators with production settings on the tables in a data directory.

Models are trained with one fold of the documents held out. Results flag that fold as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.decontamination import benchmark_overlap
from fleetledger.llm.embedding_duplicates import embedding_duplicate_groups
from fleetledger.llm.language_id import fit_language_id, identify_language
from fleetledger.llm.language_model import fit_language_model, score_documents
from fleetledger.llm.mentions import BASE_KINDS
from fleetledger.llm.near_duplicates import near_duplicate_groups
from fleetledger.llm.packing import pack_documents
from fleetledger.llm.personal_data import find_personal_data
from fleetledger.llm.sketches import SimilarityConfig
from fleetledger.llm.tables import in_fold, read_corpus_table
from fleetledger.llm.toxicity import fit_toxicity_to_reviews, score_toxicity
from fleetledger.llm.url_filter import Rule, host_reputation, classify_urls, lacks_prose

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's rate of pages without prose."""
    pages = read_corpus_table(spark, data_dir, "pages")
    outcomes = pages.select("url", lacks_prose(F.col("html")).alias("bad"))
    return classify_urls(pages, host_reputation(outcomes), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a log-bilinear model and an add-one smoothed unigram model."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    return _with_held_out_flag(
        score_documents(documents, fit_language_model(documents.filter(~held_out))),
        held_out,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using 4-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on confirmed positives and unlabelled text."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    model = fit_toxicity_to_reviews(
        documents.filter(~held_out), labels.filter(~held_out)
    )
    return _with_held_out_flag(score_toxicity(documents, model), held_out).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return embedding_duplicate_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a byte-level convolutional network."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return _with_held_out_flag(
        identify_language(documents, fit_language_id(documents.filter(~held_out))),
        held_out,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest for ``BASE_KINDS``, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )
