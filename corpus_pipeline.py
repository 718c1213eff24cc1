"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns and keep ``n_chars`` in sync with the text. See each
operator for how it handles null IDs, null or empty text, and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from budgetweave.llm import corpus, secret_scan
from budgetweave.llm.queries import packing_layout, train_toxicity_model
from budgetweave.llm.secret_findings import generate_synthetic_findings
from budgetweave.llm.simhash import drop_near_duplicates
from budgetweave.llm.suffix_dedup import remove_repeated_passages
from budgetweave.llm.toxicity import drop_toxic
from budgetweave.sources.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels`` in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return remove_repeated_passages(docs, min_bytes=50)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No rows are dropped."""
    return secret_scan.redact(
        docs, secret_scan.train(generate_synthetic_findings(spark))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their IDs and positions in the sequences."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
