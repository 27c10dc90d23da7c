"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Null, empty and blank texts, unusual whitespace, multibyte characters, a duplicate, and two very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé no-break \U0001f600 İK\x1c wide space",
    "the same text twice",
    "the same text twice",
    "x" * 70_000,
    " ".join(f"w{i % 7919}" for i in range(30_000)),
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "spans",
    "block",
    "kept",
    "shard",
    "size",
    "part",
    "number",
    "label",
    "rule_0",
    "a.b",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(vocab_size)}x" for _ in range(n_words))


def table(
    spark: SparkSession, columns: dict[str, pa.Array], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, clashing: bool = False
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    return table(spark, columns | extra_columns)


def benchmark(spark: SparkSession, items: list[tuple]) -> DataFrame:
    return spark.createDataFrame(items, "item_id long, text string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
