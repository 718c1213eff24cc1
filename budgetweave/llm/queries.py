"""Queries that run each operator over its full input table with production settings.

Every query takes a SparkSession and a directory of Parquet tables. Where an operator's output is as
large as the corpus, the query returns digests instead, which can be used to compare runs.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    substring,
    to_json,
    zeroifnull,
)

from budgetweave.llm import (
    byte_bpe,
    corpus,
    license_scan,
    secret_scan,
    toxicity,
    vantage_trees,
)
from budgetweave.llm.expressions import bind
from budgetweave.llm.packing import pack_documents
from budgetweave.llm.secret_findings import generate_synthetic_findings
from budgetweave.llm.simhash import group_near_duplicates
from budgetweave.llm.suffix_dedup import find_repeated_passages
from budgetweave.llm.threshold_search import quantize, top_inner_products
from budgetweave.llm.token_store import read_tokens, write_tokens
from budgetweave.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from budgetweave.sources.workspace import scratch_folder

_QUERY_SAMPLE_INTERVAL = 100


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Euclidean distance."""
    vectors = corpus.read(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    return vantage_trees.search(vantage_trees.build_index(vectors), queries)


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 inner products for every 100th embedding, quantized in steps of 1/1024."""
    vectors = corpus.read(spark, sf_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding").alias("embedding"))
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and a digest of its redacted text."""
    forest = secret_scan.train(generate_synthetic_findings(spark))
    return secret_scan.scan(corpus.read(spark, sf_dir, "documents"), forest).select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = corpus.read(spark, sf_dir, "documents")
    score = train_toxicity_model(docs, sf_dir).score(spark).alias("score")
    scored = docs.select("doc_id", toxicity.is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``sf_dir`` that are not held out."""
    labels = corpus.read(docs.sparkSession, sf_dir, "labels")
    return toxicity.train(docs, labels.filter(~toxicity.is_held_out()))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and hash its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    ids_json = to_json("ids").cast("binary")
    ids_csv = bind(
        ids_json, lambda array: substring(array, lit(2), octet_length(array) - 2)
    )
    return byte_bpe.encode(corpus.read(spark, sf_dir, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip token ids through an ORC store and return each document's offset and checksum."""
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    store_path = str(scratch_folder(spark, "tokens"))
    write_tokens(corpus.read(spark, sf_dir, "documents"), encoder, store_path)
    checksum = _crc32_of_ids(col("ids")).alias("ids_crc32")
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that already occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return find_repeated_passages(corpus.read(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(corpus.read(spark, sf_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return pieces with token ids and checksums."""
    path = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(docs, DocumentEncoder(docs.sparkSession, path, end_id=1))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(corpus.read(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels. The ``base`` columns cover verbatim matches only."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    verbatim_matches = F.filter(matches, lambda match: match["verbatim"])
    return license_scan.scan(corpus.read(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(verbatim_matches).cast("long").alias("n_base"),
        array_min(verbatim_matches["start"]).alias("first_word"),
        array_max(verbatim_matches["start"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["score"])).alias("score"),
    )


def _crc32_of_ids(token_ids: Column) -> Column:
    """Compute the CRC-32 of an array of token ids encoded as little-endian 32-bit integers."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        ids_per_doc = np.split(values, id_lists.offsets.to_numpy())[1:-1]
        return pa.array(map(zlib.crc32, ids_per_doc), pa.int64())

    return crc32(token_ids)
