import pytest

from shoptrail.llm import queries, tally
from tests.llm.support import get_executed_plan, generate_prose, write_corpus
from tests.support import assert_same_rows


@pytest.fixture
def copied_dir(tmp_path) -> str:
    texts = (
        f"{generate_prose(i % 20, 60)} {generate_prose(i, i % 7)}" for i in range(100)
    )
    return write_corpus(tmp_path, documents=enumerate(texts))


def shrink_blocks_and_tasks(monkeypatch) -> None:
    monkeypatch.setattr(tally, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(tally, "MAX_TASKS", 1)


@pytest.mark.parametrize("query", [queries.lm_scoring, queries.jaccard_join])
def test_multiple_blocks_per_task_do_not_change_results(
    spark, copied_dir, monkeypatch, query
):
    expected = query(spark, copied_dir).collect()
    shrink_blocks_and_tasks(monkeypatch)
    assert_same_rows(query(spark, copied_dir).collect(), expected)


def test_more_blocks_do_not_add_tasks_or_shuffles(spark, copied_dir, monkeypatch):
    shuffle_count = get_executed_plan(queries.lm_scoring(spark, copied_dir)).count(
        "Exchange"
    )
    shrink_blocks_and_tasks(monkeypatch)
    scores_df = queries.lm_scoring(spark, copied_dir)
    assert get_executed_plan(scores_df).count("Exchange") == shuffle_count
    assert scores_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
