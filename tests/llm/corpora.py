"""Small synthetic corpora and naive reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï cödé 字 😀 \u00a0 İ",
    "\x00 \x1c\x85",
    "y" * 30_000,
    "z " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row number score spans text_hash keys value count digest sketch partition tile host path rule verdict node "
    "component_id kept n_words bytes_so_far bad_rate width"
).split()


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po we da"
) -> str:
    """Generate ``num_words`` random words from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a document DataFrame with optional extra string columns. IDs count from 0 unless ``ids`` is given."""
    texts = pa.array(texts, pa.string())
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": texts,
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | {name: pa.array(v, pa.string()) for name, v in extra_columns.items()}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def min_reachable_ids(neighbours: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component."""
    labels: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
