"""Tests for writing token IDs to ORC and reading them back."""

from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from budgetweave.llm.token_store import read_tokens, write_tokens
from budgetweave.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, resolve_tokenizer_file("word_bpe_49k.json"), end_id=2)


@pytest.mark.usefixtures("many_partitions")
def test_round_trip_returns_all_rows_in_order_with_contiguous_offsets(
    spark, encoder, tmp_path
):
    rows = (
        make_edge_case_rows()
        + [(900 - n, generate_text(n, n)) for n in range(60)]
        + [(70, "same")] * 50
    )
    write_tokens(make_documents_df(spark, rows), encoder, str(tmp_path))
    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("word_bpe_49k.json")))
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for n, text in rows
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert [row.doc_id for row in actual[2:]] == sorted(
        n for n, _ in rows if n is not None
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 4


def test_stripes_are_read_in_parallel_and_pruned(spark, encoder, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.maxMetadataStringLength": "500",
        }
    )
    docs_df = make_documents_df(
        spark, [(2 * n, generate_text(20, n)) for n in range(6000)]
    )
    write_tokens(
        docs_df, encoder, str(tmp_path), stripe_bytes=1 << 15, index_stride=1000
    )
    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 3 and orc.ORCFile(file).row_index_stride == 1000

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64KB",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    tokens_df = read_tokens(spark, str(tmp_path))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 3

    def count_scanned_rows(doc_id):
        filtered_df = tokens_df.filter(tokens_df.doc_id == doc_id)
        assert len(filtered_df.collect()) == (
            doc_id % 2 == 0
        ) and "EqualTo(doc_id" in get_physical_plan(filtered_df)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # ID 5001 is absent but within a row group's min/max, so only the Bloom filter can prune it.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0


def test_empty_store_is_readable_and_rejects_overwrite(spark, encoder, tmp_path):
    write_tokens(make_documents_df(spark, []), encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(make_documents_df(spark, [(1, "new")]), encoder, str(tmp_path))
