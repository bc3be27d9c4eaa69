"""Tests that results are unchanged when shuffle output is lost and recomputed, as happens after executor failure."""

import pytest

from barloom.llm import queries
from tests.llm.corpora import to_multiset


@pytest.mark.parametrize(
    "query", [queries.balanced_shards, queries.packed_pieces, queries.page_texts]
)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, small_tables, query
):
    result = query(spark, small_tables)
    expected = to_multiset(result)
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert to_multiset(result) == expected
