"""Parse and serialize WARC records (ISO 28500), decode their HTTP responses, and extract text and links from HTML."""

import base64
import codecs
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]{1,8})[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)

# Unclosed comments and tags extend to the end of the page, as in a browser. This also keeps matching linear-time.
_HIDDEN_HTML_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG_PATTERN = re.compile(r"<([/!?]?[A-Za-z][A-Za-z0-9]*)([^>]*)>?")
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p "
    "pre section table td th title tr ul"
).split()
_LINE_BREAKS = frozenset([*_BLOCK_TAGS, *(f"/{name}" for name in _BLOCK_TAGS)])


class MalformedError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        """Split header from body at the first blank line, unfolding header lines and replacing their invalid UTF-8."""
        header_end = _HEADER_END_PATTERN.search(data)
        if not data.startswith(f"{protocol}/".encode()) or not header_end:
            raise MalformedError(f"no {protocol} header")
        header = _HEADER_FOLD_PATTERN.sub(
            " ", data[: header_end.start()].decode(errors="replace")
        )
        first_line, *lines = header.replace("\r", "").split("\n")
        pairs = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, _, value in pairs],
            data[header_end.end() :],
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    record = Message.parse(data, "WARC")
    length_match = _CONTENT_LENGTH_PATTERN.search(data, 0, len(data) - len(record.body))
    if not length_match or int(length_match[1]) > len(record.body):
        raise MalformedError(
            "record is cut off" if length_match else "no Content-Length"
        )
    return record._replace(body=record.body[: int(length_match[1])])


def serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding the block digest and length."""
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{header}\r\n".encode(), block, RECORD_END))


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by Content-Length. Unexpected lines between records yield one malformed record."""
    unparsed_lines: list[bytes] = []
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            unparsed_lines.append(line)
            continue
        if malformed_record := b"".join(unparsed_lines).strip():
            yield malformed_record
        unparsed_lines, header_lines = [], [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        length_match = _CONTENT_LENGTH_PATTERN.search(header := b"".join(header_lines))
        size = int(length_match[1]) if length_match else 0
        block = stream.read(size)
        yield header + block + (RECORD_END if len(block) == size else b"")
    if malformed_record := b"".join(unparsed_lines).strip():
        yield malformed_record


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against the data. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message, max_bytes: int) -> str:
    """Decode a response body to text, handling chunked encoding and compression. The charset defaults to UTF-8."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = b"".join(_iter_chunks(body))
    content_encoding = headers.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress(body, max_bytes)
    elif content_encoding not in ("", "identity"):
        raise MalformedError(f"unknown content encoding {content_encoding}")
    charset = _CHARSET_PATTERN.search(
        headers.get("content-type", "").encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    try:
        return body.removeprefix(codecs.BOM_UTF8).decode(
            charset[1].decode() if charset else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    offset = 0
    while (header := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        yield body[header.end() : offset]
    if not header:
        raise MalformedError("broken chunks")


def _decompress(body: bytes, max_bytes: int) -> bytes:
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, max_bytes)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise MalformedError("compressed body is broken or too large")


class Page(NamedTuple):
    """An HTML page's title, visible text (one line per block element) and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]

    @classmethod
    def parse(cls, markup: str) -> "Page":
        """Parse HTML, tolerating malformed markup."""
        parts = _TAG_PATTERN.split(
            _HIDDEN_HTML_PATTERN.sub("", markup.replace("\n", " "))
        )
        tags = [tag.lower() for tag in parts[1::3]]
        attributes = parts[2::3]
        texts = parts[3::3]
        raw_text = parts[0] + "".join(
            [
                f"\n{text}" if tag in _LINE_BREAKS else text
                for tag, text in zip(tags, texts)
            ]
        )
        lines = (
            " ".join(line.split())
            for line in html.unescape(raw_text).split("\n")
            if line
        )
        href_matches = (
            _HREF_PATTERN.search(attrs)
            for tag, attrs in zip(tags, attributes)
            if tag == "a"
        )
        return cls(
            title=(
                " ".join(html.unescape(texts[tags.index("title")]).split())
                if "title" in tags
                else None
            ),
            text="\n".join(filter(None, lines)),
            links=[
                html.unescape(match[match.lastindex]) for match in href_matches if match
            ],
        )
