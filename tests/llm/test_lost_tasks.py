"""Test that retrying tasks that fail after doing their work produces the same files and rows."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark import TaskContext

from driftwell.llm import sharding, token_store, warc_writer
from driftwell.llm.task_files import published
from driftwell.llm.warc_reader import read_index, read_records
from driftwell.session import materialize
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_token_store import get_tokenizer_path
from tests.support import assert_same_rows, column

ROWS = [(n, generate_text(20, n)) for n in range(200)]


def make_flaky_publisher(when: str):
    """Wrap `published` so each task's first attempt fails "before" or "after" its file is committed."""

    @contextmanager
    def publish(directory: str, name: str):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        with published(directory, name) as stream:
            yield stream
            if is_first_attempt and when == "before":
                raise ConnectionError("executor lost")
        if is_first_attempt:
            raise ConnectionError("executor lost")

    return publish


@pytest.mark.parametrize("when", ["before", "after"])
def test_retried_tasks_write_each_row_exactly_once(spark, monkeypatch, tmp_path, when):
    for module in (token_store, warc_writer):
        monkeypatch.setattr(module, "published", make_flaky_publisher(when))
    input_df = create_documents_df(spark, ROWS)
    tokens_dir = str(tmp_path / "tokens")
    packages_dir = str(tmp_path / "packages")
    token_store.write_token_store(input_df, tokens_dir, get_tokenizer_path(), end_id=2)
    pages_df = input_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    warc_writer.write_packages(pages_df, packages_dir, datetime(2024, 3, 1))

    assert column(token_store.read_token_store(spark, tokens_dir), "doc_id") == list(
        range(200)
    )
    assert_same_rows(
        read_records(read_index(spark, packages_dir)).selectExpr("string(payload)"),
        input_df.select("text"),
    )


def test_shard_assignment_is_deterministic_across_retries(spark, monkeypatch, tmp_path):
    input_df = materialize(create_documents_df(spark, ROWS))
    original_matrix_line = sharding.matrix_line
    expected_df = sharding.write_shuffled_shards(
        input_df, str(tmp_path / "undisturbed"), 4
    )

    def flaky_matrix_line(sources, targets, source, seed):
        if source == 1 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return original_matrix_line(sources, targets, source, seed)

    monkeypatch.setattr(sharding, "matrix_line", flaky_matrix_line)
    assert_same_rows(
        sharding.write_shuffled_shards(input_df, str(tmp_path / "disturbed"), 4),
        expected_df,
    )
