"""Tests for running a query from the command line."""

from unittest.mock import patch

from paystrata.llm.__main__ import main
from tests.llm.corpora import make_documents_df
from tests.support import collect_sorted_tuples


def test_cli_writes_query_result(spark, tmp_path):
    make_documents_df(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with patch("paystrata.llm.__main__.build_session", return_value=spark):
        main(["licence_scan", str(tmp_path), f"{tmp_path}/result"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "labels"
    ) == [(1, "reserved")]
