"""Detect and redact personal data (PII) using bootstrapped extraction (Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are matched by format and serve as seeds. The contexts of
seeds and candidate identifiers form a bipartite graph of patterns and instances. A pattern is trusted if most of its
distinct instances are known. Its remaining instances then become known, inherit the pattern's confidence, and can
support further patterns. Every occurrence of a known instance is flagged.

The text is scanned once, and all later steps operate on the extracted mentions. Graph edges are deduplicated, so a
repeated passage counts only once.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.frames import stores_result, select_texts
from fleetledger.llm.mentions import KINDS, LEARNT_KIND, context_patterns, mentions
from fleetledger.llm.text import slice_batches
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize

_MENTION_TYPE = pa.struct(
    {
        "span": pa.struct(
            {
                "start": pa.int64(),
                "rank": pa.int32(),
                "end": pa.int64(),
                "kind": pa.string(),
            }
        ),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "mentions": pa.list_(_MENTION_TYPE)}
)


@stores_result
def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the detected ``spans`` (``kind``, ``start``, ``end``) for each row.

    Spans use code point offsets with an exclusive end, and are sorted by start, then in ``KINDS`` order. Spans of the
    base kinds are always included; bootstrapped spans have the kind ``identifier``. ``seeds`` can supply additional
    known identifiers in an ``instance`` column. A pattern is trusted if it has at least ``min_support`` known instances
    and ``sum(confidence) / (total instances + 1)`` is at least ``min_confidence``.

    Null or empty text has no spans. Each input row produces one output row regardless of its id, and duplicates add no
    evidence.
    """
    hashed = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    scanned = hashed.mapInArrow(
        _scan_mentions, from_arrow_schema(_SCAN_SCHEMA)
    ).withColumn("row", F.monotonically_increasing_id())
    scanned = materialize(scanned)
    all_mentions = scanned.select("row", F.inline("mentions"))
    is_candidate = F.col("span.kind") == LEARNT_KIND

    seed_instances = all_mentions.where(~is_candidate).select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(F.lower("instance")))
    edges = all_mentions.select(
        "instance", F.explode("patterns").alias("pattern")
    ).distinct()
    known_instances = bootstrap(
        edges, seed_instances, iterations, min_support, min_confidence
    )

    learnt_spans = (
        lookup(
            all_mentions.where(is_candidate).drop("patterns"),
            known_instances,
            "instance",
        )
        .where("confidence IS NOT NULL")
        .groupBy("row")
        .agg(F.collect_list("span").alias("learnt"))
    )
    base_spans = F.filter("mentions.span", lambda span: span["kind"] != LEARNT_KIND)
    sorted_spans = F.sort_array(F.concat(base_spans, F.coalesce("learnt", F.array())))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.join(learnt_spans, "row", "left").select(
        "doc_id", "text_hash", spans.alias("spans")
    )


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Expand seeds over distinct (``pattern``, ``instance``) edges; return each known ``instance`` and ``confidence``.

    An instance's confidence is fixed when it is first discovered, so a pattern cannot inflate its own matches' scores.
    """
    edges = materialize(edges)
    known_instances = materialize(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    for _ in range(iterations):
        scored_edges = lookup(edges, known_instances, "instance", reused=True)
        trusted_patterns = (
            scored_edges.groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                (F.sum("confidence") / (F.count("*") + 1)).alias("trust"),
            )
            .where(
                (F.col("support") >= min_support) & (F.col("trust") >= min_confidence)
            )
        )
        new_instances = materialize(
            lookup(
                scored_edges.where("confidence IS NULL"), trusted_patterns, "pattern"
            )
            .where("trust IS NOT NULL")
            .groupBy("instance")
            .agg(F.max("trust").alias("confidence"))
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.union(new_instances)
    return known_instances


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    *,
    length_column: str = "n_chars",
    **options,
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with ``<KIND>``, preserving all rows and columns.

    Overlapping spans are merged and labelled with the kind of the first. If ``length_column`` exists, it is updated to
    the redacted length. Rows without spans are unchanged.
    """
    detections = (
        find_personal_data(documents, seeds, **options)
        .where("size(spans) > 0")
        .distinct()
    )
    keyed_rows = (
        select_texts(documents, F.struct("*").alias("row"))
        .withColumn("text_hash", F.xxhash64("text"))
        .drop("text")
    )
    text_to_redact = F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text"))
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if length_column in documents.columns:
        redacted_row = redacted_row.withField(
            length_column,
            F.length("redacted").cast(documents.schema[length_column].dataType),
        )
    return (
        lookup(keyed_rows, detections, "doc_id", "text_hash")
        .withColumn(
            "redacted", F.arrow_udf(_redact_texts, "string")(text_to_redact, "spans")
        )
        .select(
            F.when(F.isnull("redacted"), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _scan_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_mentions(text: str) -> list[dict]:
        return [
            {
                "span": span._asdict() | {"rank": KINDS.index(span.kind)},
                "instance": text[span.start : span.end].lower(),
                "patterns": context_patterns(text, span),
            }
            for span in mentions(text)
        ]

    for batch in slice_batches(batches):
        scan_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
        batch_mentions = [
            extract_mentions(text.as_py()) if should_scan else []
            for text, should_scan in zip(batch["text"], scan_mask)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], batch_mentions], schema=_SCAN_SCHEMA
        )


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and redact(text, text_spans) for text, text_spans in pairs], pa.string()
    )
