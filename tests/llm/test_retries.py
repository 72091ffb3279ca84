"""Results are unchanged when a task fails after doing its work (e.g. on executor loss) and is retried."""

import pytest
from pyspark import TaskContext

from martwright.llm import execution
from martwright.llm.recompression import remove_repeated_passages
from martwright.llm.token_store import TokenStore
from tests.llm.corpus import create_docs_df, generate_overlapping_docs
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_df(spark, generate_overlapping_docs(seed=7, documents=20))


def fail_first_attempts(monkeypatch, marker_file) -> None:
    """Fail each Python task's first attempt after it computes its first batch, and create `marker_file`."""
    batch_maker = execution._batch_maker

    def failing_batch_maker(spark, schema):
        to_batch = batch_maker(spark, schema)

        def fail_once(columns):
            if TaskContext.get().attemptNumber() == 0:
                marker_file.touch()
                raise InterruptedError
            return to_batch(columns)

        return fail_once

    monkeypatch.setattr(execution, "_batch_maker", failing_batch_maker)


def test_shards_from_failed_attempts_are_ignored(spark, docs, tmp_path, monkeypatch):
    def collect_documents(store: TokenStore) -> list:
        return store.documents().selectExpr("doc_id", "start", "hex(ids)").collect()

    expected = collect_documents(
        TokenStore(spark, str(tmp_path / "undisturbed")).write(docs)
    )
    fail_first_attempts(monkeypatch, tmp_path / "failed")
    store = TokenStore(spark, str(tmp_path / "retried")).write(docs)
    assert len(list((tmp_path / "retried").glob("*.dac"))) > store.manifest().count()
    assert_rows_equal(collect_documents(store), expected)


def test_retried_tasks_remove_the_same_passages(docs, tmp_path, monkeypatch):
    def collect_deduplicated() -> list:
        return (
            remove_repeated_passages(docs)
            .select("doc_id", "kept_text", "n_removed")
            .collect()
        )

    expected = collect_deduplicated()
    fail_first_attempts(monkeypatch, tmp_path / "failed")
    assert_rows_equal(collect_deduplicated(), expected)
    assert (tmp_path / "failed").exists() and any(row.n_removed for row in expected)
