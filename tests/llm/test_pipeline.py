import corpus_pipeline
from shoptrail.llm.__main__ import main
from tests.llm.support import (
    COLUMNS,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_bpe import as_bytes
from tests.support import rows


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The password is a dummy value, not a real credential.
    texts = {
        1: generate_prose(1, 200).upper(),
        2: generate_prose(1, 200),
        3: generate_prose(1, 200) + " and a little more",
        4: f"{generate_prose(2, 100)} {generate_prose(3, 20)}",
        5: f"{generate_prose(4, 100)} password = hunter2hunter2",
        6: generate_prose(5, 100),
        7: None,
    }
    data_dir = write_corpus(
        tmp_path, documents=texts.items(), benchmark=[(1, generate_prose(3, 20))]
    )
    expected_texts = {
        2: texts[2],
        5: f"{generate_prose(4, 100)} password = [SECRET]",
        6: texts[6],
    }
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "text", "ids") == [
        (doc_id, text, as_bytes(reference_token_ids(text)))
        for doc_id, text in expected_texts.items()
    ]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus_dir):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    results = [
        stage(spark, docs, odd_corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.dtypes for result in results[:-1]] == [
        list(COLUMNS["documents"].items())
    ] * 4
    assert [len(result.collect()) for result in results] == [5, 14, 10, 17, 17]


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()


def test_cli_writes_all_result_rows(spark, odd_corpus_dir, tmp_path):
    main(["secret_scan", "--tables", odd_corpus_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(edge_case_rows())
