"""Builders for small document and vector DataFrames. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "score",
    "start",
    "end",
    "spans",
    "count",
    "row",
    "copy",
    "variant",
    "fingerprint",
    "identity",
    "ids",
    "toxic",
    "words",
    "id",
    "vector",
    "width",
    "rank",
    "shard",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "It's  two   spaces\n\n\nand lines \n",
    "naïve café\u00a0 \u2003x 日本語のテキスト 🙂🙂 e\u0301 ΟΔΟΣ. İ\u212a\x00\x1c \x85.",
    "end.<|endoftext|>start, isn't it?! 12345 #tag a#b",
    "a" * 3000,
]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, duplicate rows and IDs, and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        generate_text(40, 1),
        generate_text(40, 1),
    ]
    duplicates = [
        (20, generate_text(30, 2)),
        (20, generate_text(30, 2)),
        (20, generate_text(30, 3)),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, generate_text(30, 2)),
        (None, None),
        (-5, generate_text(25, 4)),
    ]


def _with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of (ID, text) pairs plus ``source``, ``n_chars`` and conflicting columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in rows
    ]
    return _with_conflicting_columns(spark, pa.Table.from_pylist(records, schema))


def make_vectors_df(
    spark: SparkSession, rows, element_type: pa.DataType = pa.float64()
) -> DataFrame:
    """Build a DataFrame of (ID, vector) pairs plus conflicting columns."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return _with_conflicting_columns(spark, pa.Table.from_pylist(records, schema))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
