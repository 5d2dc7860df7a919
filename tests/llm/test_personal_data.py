"""Test PII detection against reference regexes, and bootstrapping on a hand-built graph. All numbers are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.mentions import find_base_spans, mentions
from fleetledger.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"@.+-_ ()aé\n019",
    "a@b.c",
    "1.2.3",
    ".255",
    ".256",
    "0000",
    "4111 1111",
    "1111-1111",
    "+1 (555) 010",
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int(d) if i % 2 == 0 else "0516273849".index(d)
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(database=None, deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == reference_pii_spans(text)


def test_detects_each_pii_type_with_code_point_offsets():
    text = "😀 a@b.co 10.0.0.255 4111-1111-1111-1111, +1 (555) 010-0199; 1.2.3.256, 4111-1111-1111-1112"
    assert find_base_spans(text) == [("email", 2, 8), ("ip", 9, 19), ("phone", 41, 58)]
    assert find_base_spans(text[20:]) == [("card", 0, 19), ("phone", 21, 38)]


def test_long_runs_take_linear_time():
    runs = [fragment * 200_000 for fragment in ("a", "a@", "-", "+1", "7")]
    assert mentions(f"{' '.join(runs)}.1.1.1") == []


def learnt(spark, texts, **options) -> set[str]:
    detections = collect_by_id(
        find_personal_data(with_conflicting_columns(documents(spark, texts)), **options)
    )
    for doc_id, row in detections.items():
        assert [
            span for span in row.spans if span.kind != "identifier"
        ] == find_base_spans(texts[doc_id] or "")
    return {
        texts[i][s.start : s.end]
        for i, row in detections.items()
        for s in row.spans
        if s.kind == "identifier"
    }


FIRST_HOP_CODES = [f"AB-{1000 + i}" for i in range(15)]
CHAINED_TEXTS = [
    *(f"reach me at person{i}@example.org" for i in range(150)),
    *(f"reach me at {code}" for code in FIRST_HOP_CODES),
    *(f"badge number {code}" for code in [*FIRST_HOP_CODES, "ZZ-9999"]),
    *(f"built in 2020-01-{10 + i}" for i in range(20)),
    *(f"built in 10.0.0.{i}" for i in range(3)),
    *["one friend same@example.org"] * 100,
    "one friend QQ-1234",
    *EDGE_CASE_TEXTS,
]


def test_bootstraps_new_patterns_from_detected_identifiers(spark, at_large_scale):
    assert learnt(spark, CHAINED_TEXTS) == {*FIRST_HOP_CODES, "ZZ-9999"}


def test_single_iteration_expands_one_hop_with_custom_seeds(spark):
    seeds_df = spark.createDataFrame([("qq-1234",), (None,)], "instance string")
    assert learnt(spark, CHAINED_TEXTS, seeds=seeds_df, iterations=1) == {
        *FIRST_HOP_CODES,
        "QQ-1234",
    }


def test_redaction_handles_overlapping_spans_and_duplicate_or_null_ids(spark):
    texts = [
        "to 10.0.0.1@b.co é a@b.co.",
        "at 10.0.0.1",
        "at 10.0.0.1",
        "at 10.0.0.2",
        "clean",
        "",
        None,
    ]
    df = with_conflicting_columns(documents(spark, texts, ids=[1, 2, 2, None, 2, 3, 4]))
    redacted_df = redact_personal_data(df)
    assert redacted_df.columns == df.columns
    expected = [
        "to <EMAIL> é <EMAIL>.",
        "at <IP>",
        "at <IP>",
        "at <IP>",
        "clean",
        "",
        None,
    ]
    assert sorted((row.text for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_redaction_updates_n_chars_even_for_invalid_utf8(spark):
    df = spark.sql(
        "VALUES (1, string(X'FF') || ' 10.0.0.1', 10), (2, 'clean', NULL) AS rows(doc_id, text, n_chars)"
    )
    assert sorted(redact_personal_data(df).collect()) == [
        (1, "\ufffd <IP>", 6),
        (2, "clean", None),
    ]


def test_no_documents(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
