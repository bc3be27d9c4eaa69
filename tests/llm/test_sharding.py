"""Tests that shards are contiguous, have no gaps and are balanced by byte size."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.sharding import assign_shards, write_shards
from barloom.session import session_setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    to_multiset,
    generate_text,
    records,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_shards_are_contiguous_and_balanced_with_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n % 40) for n in range(200))]),
        *[(77, "copy")] * 100,
        (None, "x"),
    ]
    sharded_rows = sorted(
        records(assign_shards(with_colliding_columns(table(spark, rows)), 5)),
        key=lambda r: (r["shard"], r["slot"]),
    )
    assert to_multiset(
        (row["doc_id"], row["text"]) for row in sharded_rows
    ) == to_multiset(rows)
    assert [row["doc_id"] for row in sharded_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    n_rows, n_bytes = Counter(), Counter()
    for row in sharded_rows:
        assert (row["slot"], row["size"]) == (
            n_rows[row["shard"]],
            len((row["text"] or "").encode()) + 1,
        )
        n_rows[row["shard"]] += 1
        n_bytes[row["shard"]] += row["size"]
    assert all(abs(n_bytes[shard] - n_bytes.total() / 5) <= 301 for shard in range(5))
    assert_input_columns_preserved(sharded_rows, ["size", "shard", "slot"])


def test_oversized_text_leaves_empty_shards_and_empty_table_has_no_shards(spark):
    sharded_df = assign_shards(table(spark, enumerate(["a", "b" * 1_000_000, "c"])), 4)
    assert to_multiset(sharded_df["doc_id", "shard", "slot"]) == to_multiset(
        [(0, 0, 0), (1, 2, 0), (2, 3, 0)]
    )
    assert assign_shards(table(spark, []), 4).isEmpty()


def test_written_shards_read_back_in_order(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, ((n, "text") for n in reversed(range(60)))), 3),
        f"{tmp_path}/out",
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(20, 40))


def test_balanced_shards_query_matches_sql_without_python_udfs(
    spark, medium_tables, capsys
):
    shards_df = queries.balanced_shards(spark, medium_tables)
    assert_same_rows(
        shards_df["doc_id", "size", "shard", "slot"],
        run_sql(queries_sql.BALANCED_SHARDS, medium_tables),
    )
    shards_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
