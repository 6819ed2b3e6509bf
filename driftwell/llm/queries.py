"""Predefined queries that run the corpus operators on a directory of Parquet tables. Each takes (spark, data_dir).

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`. Output files are written to shared scratch
space. Text and file results are reported as digests so that two runs can be compared row by row.
"""

import os
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftwell.functions.syntax import literal
from driftwell.llm.decontamination import find_contamination
from driftwell.llm.jaccard_join import find_near_duplicate_groups
from driftwell.llm.line_dedup import remove_repeated_lines
from driftwell.llm.nearest_vectors import build_index, search_index
from driftwell.llm.packing import pack_documents
from driftwell.llm.sharding import write_shuffled_shards
from driftwell.llm.substring_dedup import remove_repeated_passages
from driftwell.llm.token_store import read_token_store, write_token_store
from driftwell.llm.tokens import count_tokens
from driftwell.llm.toxicity import score_toxicity, train_toxicity
from driftwell.llm.warc_reader import read_index, read_records
from driftwell.llm.warc_writer import ORIGINAL_PAGE_FIELD, PAGE_FIELD, write_packages
from driftwell.operators.frames import named_columns
from driftwell.session import create_scratch_dir
from driftwell.sources.dataset import read_dataset

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
# Holdout split: the 25% of documents whose labels are excluded from training.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def expected_sql(name: str) -> str:
    """Load the reference DuckDB SQL that tests use to compute a query's expected result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC and return each record's payload size, digest and, for revisits, the original page."""
    output_dir = create_scratch_dir(spark, "packages")
    write_packages(
        read_dataset(spark, data_dir, "pages"),
        output_dir,
        captured_at=datetime.now(UTC),
    )
    is_revisit = "record_type = 'revisit'"
    header_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_records(read_index(spark, output_dir)).select(
        *named_columns(
            page_id=f"bigint(headers['{PAGE_FIELD.lower()}'])",
            payload_bytes=f"IF({is_revisit}, bigint(http_headers['content-length']), length(payload))",
            payload_digest=f"IF({is_revisit}, {header_digest}, sha2(payload, 256))",
            record_type="record_type",
            refers_to=f"bigint(headers['{ORIGINAL_PAGE_FIELD.lower()}'])",
            url="url",
        )
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the documents to a token store and return each document's offset, token count and token ID checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    documents_df = read_dataset(spark, data_dir, "documents")
    write_token_store(
        documents_df, output_dir, tokenizer_file or default_tokenizer_file(), END_ID
    )
    tokens_df = read_token_store(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_dataset(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after removing lines that are within one word edit of an earlier line."""
    deduplicated_df = remove_repeated_lines(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        *named_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of `held_out` documents."""
    documents_df = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(
        documents_df, train_toxicity(documents_df, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", *named_columns(held_out=IS_HELD_OUT), "score", "predicted"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of those whose vec_id is a multiple of `query_every`."""
    vectors_df = read_dataset(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors_df), vectors_df.filter(col("vec_id") % query_every == 0), k
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences of 512 to 8,192 tokens and return the placement of each piece."""
    documents_df = read_dataset(spark, data_dir, "documents")
    return pack_documents(
        count_tokens(documents_df, tokenizer_file or default_tokenizer_file())
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )
    whitespace_pattern = literal(r"\s{2,}|[\t-\r]")
    normalised_text = (
        f"trim(regexp_replace(coalesce(text, ''), {whitespace_pattern}, ' '))"
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_columns(kept_sha256=f"sha2({normalised_text}, 256)"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle the documents into shards of equal row counts and return each document's position, size and checksum."""
    output_dir = f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded_df = write_shuffled_shards(
        read_dataset(spark, data_dir, "documents"), output_dir, shards
    )
    text_expr = "coalesce(text, '')"
    return sharded_df.select(
        "doc_id",
        *named_columns(
            size=f"bigint(octet_length({text_expr})) + 1",
            text_crc32=f"crc32({text_expr})",
            law="'rows'",
        ),
        "shard",
        "slot",
        *named_columns(grown_shard="int(NULL)"),
    )
