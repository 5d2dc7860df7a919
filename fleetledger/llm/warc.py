"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

Both reference the response in ``WARC-Refers-To`` and copy its target URI and date. The metadata is JSON containing the
response's WARC and HTTP headers in their original order, the digest verification results and the conversion record ID.
Record IDs are derived deterministically from the response, so task retries and reruns produce identical bytes.

Reading, deriving and writing run as a single stage with no shuffle; the unit of work is a file or a partition.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.warc_format import (
    MalformedError,
    Message,
    Page,
    decode_body,
    digest,
    digest_matches,
    serialize_record,
    parse_record,
    split_records,
)

_RECORDS_SCHEMA = pa.schema({"path": pa.string(), "record": pa.binary()})
_METADATA_COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "problem",
)
_DERIVED_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(_METADATA_COLUMNS, pa.string()) | {"record": pa.binary()}
)

_MARKUP_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under a path into one row per ``record``, with its source file ``path``.

    A task loads a whole file as stored (Spark limits this to 2 GB) and decompresses it record by record. A corrupt
    gzip file yields the records before the corruption, followed by a null record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        lambda batches: _to_record_batches(_iter_records(batches), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def write_warc(records: DataFrame, output_dir: str, *, compressed: bool = True) -> None:
    """Write every non-null ``record`` to a new directory, one WARC file per partition."""
    # The text writer passes bytes through and appends a line feed to each value, so strip the trailing one here.
    without_last_byte = F.expr("string(substring(record, 1, length(record) - 1))")
    lines = records.where("record IS NOT NULL").select(without_last_byte)
    lines.write.text(
        output_dir, compression="gzip" if compressed else "none", lineSep="\n"
    )


def derive_records(
    records: DataFrame, *, max_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Derive records from the binary ``record`` column, returning ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest``, ``problem`` and the serialized ``record`` for each.

    Every response yields a ``metadata`` record, plus a ``conversion`` record if it contains HTML or plain text, even if
    empty. ``source_digest`` is its payload digest, computed if not declared. ``problem`` reports a digest mismatch or
    an undecodable body. Other record types are skipped. A null or malformed record yields one row with only
    ``problem`` set. Duplicate input records produce duplicate output.
    """

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (record.as_py() for batch in batches for record in batch["record"])
        return _to_record_batches(
            (
                row
                for source in sources
                for row in _iter_derived_records(source, max_inflated_bytes)
            ),
            _DERIVED_RECORDS_SCHEMA,
        )

    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_batches, from_arrow_schema(_DERIVED_RECORDS_SCHEMA)
    )


def _iter_derived_records(
    data: bytes | None, max_inflated_bytes: int
) -> Iterator[dict]:
    try:
        source = parse_record(data or b"")
    except MalformedError as error:
        yield {"problem": str(error)}
        return
    fields = source.by_name()
    if fields.get("warc-type", "").lower() != "response":
        return
    source_id, target_uri, date = (
        fields.get(f"warc-{name}") for name in ("record-id", "target-uri", "date")
    )
    if not source_id:
        yield {"target_uri": target_uri, "problem": "no WARC-Record-ID"}
        return
    metadata, text = _parse_response(source, fields, max_inflated_bytes)

    def build_derived_record(record_type: str, content_type: str, content: str) -> dict:
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}')}>"
        )
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Source-Payload-Digest": metadata["payload_digest"],
            "Content-Type": content_type,
        }
        values = (
            record_type,
            record_id,
            source_id,
            target_uri,
            metadata["payload_digest"],
            metadata.get("problem"),
        )
        return dict(
            zip(_METADATA_COLUMNS, values),
            record=serialize_record(headers, content.encode(errors="replace")),
        )

    conversions = (
        []
        if text is None
        else [build_derived_record("conversion", "text/plain; charset=utf-8", text)]
    )
    metadata["conversion_record_id"] = (
        conversions[0]["record_id"] if conversions else None
    )
    yield build_derived_record("metadata", "application/json", json.dumps(metadata))
    yield from conversions


def _parse_response(
    source: Message, fields: dict[str, str], max_inflated_bytes: int
) -> tuple[dict, str | None]:
    """Extract a response's metadata and its plain text, if any."""
    metadata = {"warc_headers": source.fields}
    payload = source.body
    text = None
    try:
        response = Message.parse(source.body, "HTTP")
        payload = response.body
        metadata |= {
            "http_status": response.first_line,
            "http_headers": response.fields,
        }
        media_type = (
            response.by_name()
            .get("content-type", "text/html")
            .partition(";")[0]
            .strip()
            .lower()
        )
        if media_type in _MARKUP_TYPES:
            metadata["title"], text, metadata["links"] = Page.parse(
                decode_body(response, max_inflated_bytes)
            )
        elif media_type == "text/plain":
            text = decode_body(response, max_inflated_bytes)
    except ValueError as error:
        metadata["problem"] = str(error)

    metadata["payload_length"] = len(payload)
    metadata["payload_digest"] = fields.get("warc-payload-digest") or digest(payload)
    for part, content in (("block", source.body), ("payload", payload)):
        metadata[f"{part}_digest_holds"] = is_valid = digest_matches(
            fields.get(f"warc-{part}-digest"), content
        )
        if is_valid is False:
            metadata.setdefault("problem", f"wrong {part} digest")
    return metadata, text


def _iter_records(file_batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in file_batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            try:
                for record in split_records(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
                ):
                    yield {"path": path, "record": record}
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield {"path": path}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(len(value) for value in row.values() if value)
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
