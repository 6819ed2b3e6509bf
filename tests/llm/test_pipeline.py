import pytest

import corpus_pipeline
from driftwell.llm.steps import store
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import text
from tests.support import column, create_df

LEAKED_TEXT = generate_text(15, seed=1)
FOOTER = "Printed for the members of our club"


def write_lake(spark, lake_dir, rows: list[tuple]) -> str:
    """Write the documents, labels and benchmark tables. IDs below 300 are labelled, and every fifth one is toxic."""
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "n_lines", "n_words", "component_id"
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{lake_dir}/documents.parquet"
    )
    spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    ).write.parquet(f"{lake_dir}/labels.parquet")
    create_df(spark, "item_id long, text string", [(1, LEAKED_TEXT)]).write.parquet(
        f"{lake_dir}/benchmark.parquet"
    )
    return str(lake_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(n, f"{text(n, n % 5 == 0)}\n{FOOTER}") for n in range(320)]
    rows += [
        (400, rows[1][1]),
        (401, text(2, False).replace(" ", "\n", 3)),
        (402, f"{text(402, False)} {LEAKED_TEXT}"),
    ]
    lake_dir = write_lake(spark, tmp_path, rows + make_edge_case_rows(20_000))
    removed_ids_by_stage = [
        set(range(0, 320, 5)),
        {400, 9_006},
        {401, 9_008, 2**63 - 2},
        {402},
    ]

    docs_df = spark.read.parquet(f"{lake_dir}/documents.parquet")
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = store(stage(spark, docs_df, lake_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set(column(docs_df, "doc_id")) - set(column(result_df, "doc_id"))
            == removed_ids
        )
        docs_df = result_df
    assert column(docs_df.filter(docs_df.text.contains(FOOTER)), "doc_id") == [1]
    assert docs_df.filter(
        "NOT n_chars <=> length(text) OR score != 'score' OR n_lines != 'n_lines'"
    ).isEmpty()
    assert column(
        corpus_pipeline.packed(spark, docs_df, lake_dir).filter("piece = 0"), "doc_id"
    ) == column(docs_df, "doc_id")


@pytest.mark.parametrize(
    "rows", [[], [(1, "only one"), (2, "only one")]], ids=["empty", "two_copies"]
)
def test_run_handles_empty_and_minimal_corpora(spark, tmp_path, rows):
    assert (
        column(corpus_pipeline.run(spark, write_lake(spark, tmp_path, rows)), "doc_id")
        == [1][: len(rows)]
    )
