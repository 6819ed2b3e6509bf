"""Pipeline from raw documents to packed training sequences: four cleaning stages, then packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is a directory of Parquet tables including `labels` and
`benchmark`. The cleaning stages preserve the input columns. No stage drops a document because its text is null or
empty, and empty input yields empty output. See the operator docstrings for how nulls, ties and duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftwell.llm.decontamination import decontaminate
from driftwell.llm.jaccard_join import drop_near_duplicates
from driftwell.llm.line_dedup import remove_repeated_lines
from driftwell.llm.packing import pack_documents
from driftwell.llm.queries import default_tokenizer_file, training_labels
from driftwell.llm.steps import nest_row, store, stored_result, unnest_row
from driftwell.llm.tokens import count_tokens
from driftwell.llm.toxicity import drop_toxic, train_toxicity
from driftwell.sources.dataset import read_dataset


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = train_toxicity(
        read_dataset(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and recompute `n_chars`."""
    row_without_text = col("row").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_lines(
        nest_row(docs).select(row_without_text, "row.doc_id", "row.text")
    )
    filtered_df = deduplicated_df.filter(r"n_exact + n_near = 0 OR text RLIKE '\\S'")
    length_exprs = {
        name: f"CAST(length(text) AS {dtype})"
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return unnest_row(filtered_df, text="text", **length_exprs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return decontaminate(docs, read_dataset(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens and assign each document chunk a position in a training sequence."""
    return pack_documents(count_tokens(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    return _run_stages(read_dataset(spark, sf_dir, "documents"), sf_dir)


@stored_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = store(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
