"""Tests for the production queries on the sample corpus and for the pipeline on synthetic cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetledger.llm import queries
from fleetledger.llm.tokens import read_tokenizer
from fleetledger.registry import equivalent_sql
from tests.helpers import assert_rows_equal
from tests.llm.corpora import collect_by_id, random_text
from tests.llm.test_classifiers import comment


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def held_out(rows: dict, fold: int, num_folds: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % num_folds == fold)
        for doc_id, row in rows.items()
    )
    return [row for row in rows.values() if row.held_out]


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_documents]
)
def test_query_matches_sql(spark, sample, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(equivalent_sql(query)))
    actual = query(spark, sample).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)
    assert set(expected.columns[-1].to_pylist()) == {False, True}


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    rows = held_out(collect_by_id(queries.language_model_scores(spark, sample)), 2, 7)
    assert np.mean([row.score > row.base_score for row in rows]) > 0.9


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = column(data_dir, "labels", "toxic")
    rows = [
        row
        for row in held_out(
            collect_by_id(queries.toxicity_scores(spark, data_dir)), 0, 5
        )
        if row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) > 0.9
    assert np.mean([labels[row.doc_id] for row in rows if row.predicted]) > 0.95


def test_language_detection_accuracy_on_held_out_documents(spark, sample):
    languages = column(sample, "documents", "lang")
    rows = held_out(collect_by_id(queries.document_languages(spark, sample)), 2, 4)
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) > 0.95


def test_packed_piece_checksums_match_token_ids(spark, sample):
    tokenizer = read_tokenizer()
    texts = column(sample, "documents", "text")
    token_ids = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32
        == zlib.crc32(np.array(token_ids[p.doc_id][p.start :][: p.length], "<u4"))
        for p in pieces
    )


def write_corpus(
    data_dir, texts: list, labels: dict[int, int], benchmark: dict[int, str]
) -> str:
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        },
        "labels": {
            "doc_id": pa.array(labels, pa.int64()),
            "toxic": pa.array(labels.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(benchmark, pa.int64()),
            "text": pa.array(benchmark.values(), pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_digests_of_matched_benchmark_items_and_pii_spans(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, ["1.2.3.4@b.co, one two"], {}, {9: "one", 10: "two", 11: "three"}
    )
    expected = (0, 8, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert queries.benchmark_contamination(spark, data_dir).first() == expected
    spans = b"email:0:12,ip:0:7"
    expected = (0, 1, 1, 0, 0, hashlib.sha256(spans).hexdigest(), spans.decode())
    assert queries.personal_data_spans(spark, data_dir).first() == expected


def test_pipeline_packs_exactly_the_cleaned_documents(spark, tmp_path):
    benchmark_text = random_text(7_000, 30)
    original = random_text(7_001, 200)
    edge_cases = [
        original,
        original,
        f"{original} more",
        f"{random_text(7_002, 40)} {benchmark_text}",
        "write to me@example.org",
        None,
    ]
    texts = [*map(comment, range(500)), *edge_cases]
    data_dir = write_corpus(
        tmp_path, texts, {i: int(i % 5 == 0) for i in range(250)}, {1: benchmark_text}
    )

    tokenizer, token_ids_by_doc = read_tokenizer(), {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {i: texts[i] for i in range(500) if i % 5} | {
        500: original,
        504: "write to <EMAIL>",
        505: "",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, {})).collect() == []
    )
