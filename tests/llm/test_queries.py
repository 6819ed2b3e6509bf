import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from driftwell.llm import packing, queries
from driftwell.sources.dataset import read_dataset
from tests.llm import (
    test_decontamination,
    test_nearest_vectors,
    test_packing,
    test_sharding,
)
from tests.support import assert_matches_sql, assert_same_rows


def read_table_rows(lake_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{lake_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "name", ["archived_pages", "near_duplicate_groups", "deduplicated_passages"]
)
def test_query_matches_reference_sql(spark, medium_lake, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_lake),
        queries.expected_sql(name),
        medium_lake,
    )


def test_stored_and_packed_tokens_match_reference_tokenizer(spark, small_lake):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(small_lake, "documents", "doc_id", "text")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_lake), expected)
    placements = queries.packed_documents(spark, small_lake).collect()
    test_packing.assert_valid_packing(
        placements, [(row[0], row[2]) for row in expected], packing.DEFAULT_BIN_COSTS
    )


def test_contamination_matches_brute_force(spark, medium_lake):
    documents = read_table_rows(medium_lake, "documents", "doc_id", "text")
    items = read_table_rows(medium_lake, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in test_decontamination.brute_force_contamination(
            documents, items
        )
    ]
    assert_same_rows(queries.benchmark_contamination(spark, medium_lake), expected)


def test_toxicity_meets_recall_and_precision_targets_on_holdout_set(spark, large_lake):
    labels_df = read_dataset(spark, large_lake, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, large_lake)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, actual_positives, predicted_positives = holdout_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert (
        true_positives > 0.85 * actual_positives
        and true_positives > 0.9 * predicted_positives
    )


def test_nearest_embeddings_meet_recall_target(spark, large_lake):
    vectors = read_table_rows(large_lake, "embeddings", "vec_id", "embedding")
    expected = test_nearest_vectors.brute_force_knn(
        vectors, [vec_id for vec_id, _ in vectors if vec_id % 100 == 0]
    )
    assert (
        test_nearest_vectors.recall(
            queries.nearest_embeddings(spark, large_lake).collect(), expected
        )
        >= 0.95
    )


def test_shards_contain_every_document(spark, medium_lake):
    sharded_rows = queries.shuffled_shards(spark, medium_lake).collect()
    documents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(medium_lake, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in sharded_rows],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows")
            for doc_id, text in documents
        ],
    )
    test_sharding.assert_shards_balanced_and_contiguous(sharded_rows, 8)
