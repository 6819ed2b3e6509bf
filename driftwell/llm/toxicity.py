"""Score toxicity by how much better a text compresses with a toxic Zstandard dictionary than with an ordinary one.

Toxic documents consist mostly of ordinary words, and over a long window the noise between two dictionaries outweighs
the few bytes saved on an insult. Each window is therefore a single word with a space on either side, and the toxic
dictionary is trained on discriminative words only. Unseen spellings and inflections still match partially.

The two compressed lengths map each window to a discrete grade. The grade weights, and the logistic regression that
turns a text's evidence score into a probability, are fitted out of fold, on examples held out from the dictionaries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, expr, xxhash64

from driftwell.llm.steps import WorkerSingleton, nest_row, store, unnest_row
from driftwell.llm.words import NON_ALPHANUMERIC, WordCache, Words, word_chunks
from driftwell.operators.frames import named_columns
from driftwell.session import scratch_scope

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
DICTIONARY_WORDS = 20_000
DICTIONARY_WORD_BYTES = 48
NUM_FOLDS = 3
# A word counts as toxic if it is MIN_LIFT times as frequent in toxic text and passes a log-likelihood ratio test.
# With few examples, an inflected insult may only be significant when pooled with the other words sharing its stem.
MIN_LIFT, MIN_SIGNIFICANCE = 50, 7
MIN_STEM_LIFT, MIN_STEM_SIGNIFICANCE = 20, 12
STEM_BYTES = (5, 6, 7)

# A grade combines two buckets: bytes saved by the toxic dictionary, and the remaining cost in two-byte steps.
_SAVINGS, _COSTS = 6, 4
# Zstandard stores tiny inputs uncompressed and does not search for matches in the last bytes of a block.
_PADDING = b"\xff" * 32
# Smoothing term added to every text's length, so that short texts are not penalized for their length alone.
_SHORT_TEXT_WINDOWS = 50
_CHUNK_BYTES = 1 << 20
_PRIOR_WINDOWS = 2
_RIDGE = 0.3
_NEWTON_STEPS = 50


class ToxicityModel(NamedTuple):
    """Both compression dictionaries, the log-likelihood ratio per grade, and the logistic regression coefficients."""

    toxic_dictionary: str
    ordinary_dictionary: str
    weights: tuple[float, ...]
    slope: float
    intercept: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents joined by doc_id to `labels`, whose `toxic` column is 1 or 0.

    At most `max_examples` labelled doc_ids are sampled by hash. Label rows with nulls are ignored. Texts are
    deduplicated and count as toxic if any copy is labelled toxic. If either class is missing, every text scores 0.
    """
    with scratch_scope():
        examples = store(_sample_training_examples(documents, labels, max_examples))
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel("", "", (0.0,) * (_SAVINGS * _COSTS), 0.0, -math.inf)
        counts = store(_document_frequencies(examples))
        out_of_fold_dicts = [
            _build_dictionaries(counts, set(range(NUM_FOLDS)) - {fold})
            for fold in range(NUM_FOLDS)
        ]
        graded = store(_grade_out_of_fold(examples, out_of_fold_dicts))
        weights = _fit_grade_weights(graded)
        return ToxicityModel(
            *_build_dictionaries(counts, set(range(NUM_FOLDS))),
            weights,
            *_fit_logistic_regression(graded, weights),
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the toxicity probability) and `predicted` (1 if score >= threshold, else 0) to the documents.

    The score depends only on the text. Texts are never truncated and are scored by their most toxic segment, counting
    every occurrence of a word. Null texts and texts without words score 0. Words are split on ASCII whitespace and
    punctuation, so segment other scripts beforehand.
    """
    scored = _score_documents(documents, model)
    return unnest_row(scored, score="score", predicted=f"int(score >= {threshold}D)")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that `score_toxicity` scores below the threshold."""
    return unnest_row(
        _score_documents(documents, model).filter(col("score") < threshold)
    )


def _score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    grader = WorkerSingleton(
        documents.sparkSession,
        _CompressionGrader,
        model.toxic_dictionary,
        model.ordinary_dictionary,
    )
    weights = np.array(model.weights)
    slope = model.slope
    intercept = model.intercept

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        log_odds = [
            (
                slope * _max_segment_score(weights[grades]) + intercept
                if len(grades)
                else -math.inf
            )
            for grades in grader.get().grades(texts)
        ]
        return pa.array(_sigmoid(np.array(log_odds)))

    return nest_row(documents).select("row", score_udf("row.text").alias("score"))


class _CompressionGrader:
    """Grades windows by comparing their compressed lengths under the two dictionaries."""

    def __init__(self, toxic_dictionary: str, ordinary_dictionary: str):
        compress_toxic = _build_compressor(toxic_dictionary).compress
        compress_ordinary = _build_compressor(ordinary_dictionary).compress
        single_match_bytes = len(compress_toxic(_PADDING)) + 2

        def grade_words(words: list[bytes]) -> list[int]:
            windows = [
                _widen_chars(f" {word.decode(errors='replace').lower()} ") + _PADDING
                for word in words
            ]
            lengths = np.array(
                [
                    [len(compress(window)) for window in windows]
                    for compress in (compress_toxic, compress_ordinary)
                ],
                int,
            )
            bytes_saved = lengths[1] - lengths[0]
            cost = (lengths[0] - single_match_bytes) // 2
            return (
                bytes_saved.clip(0, _SAVINGS - 1) * _COSTS + cost.clip(0, _COSTS - 1)
            ).tolist()

        self._grade = WordCache(grade_words)

    def grades(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array of window grades per text, in word order."""
        for _, words in word_chunks(
            texts, NON_ALPHANUMERIC, lower=True, chunk_bytes=_CHUNK_BYTES
        ):
            grades = np.array(self._grade(words.vocabulary), np.int8)
            yield from words.by_text(grades[words.ids])


def _widen_chars(text: str) -> bytes:
    """Encode with four bytes per character, so that even a short word is cheaper as a match than as literals."""
    return text.encode("utf-32-le")


def _build_compressor(dictionary: str) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        search_log=6,
        min_match=6,
        window_log=22,
        chain_log=21,
        hash_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        _widen_chars(f"  {dictionary}   "), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _distinct_ids(words: Words) -> Iterator[np.ndarray]:
    first_position = np.empty(len(words.vocabulary), np.int64)
    for ids in words.by_text(words.ids):
        positions = np.arange(len(ids))
        first_position[ids] = len(ids)
        np.minimum.at(first_position, ids, positions)
        yield ids[first_position[ids] == positions]


def _max_segment_score(weights: np.ndarray) -> float:
    """Return the maximum subarray sum of the weights, minus a log-length correction for chance, scaled by asinh."""
    prefix_sums = np.cumsum(weights)
    max_sum = (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums - weights, 0))
    ).max()
    return math.asinh(max_sum - math.log(len(weights) + _SHORT_TEXT_WINDOWS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(*named_columns(toxic="int(max(int(toxic)) > 0)"))
    )
    sample = broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    texts = documents.select("doc_id", "text").dropna().join(sample, "doc_id")
    return texts.groupBy("text").agg(
        *named_columns(
            toxic="max(toxic)", fold=f"int(pmod(xxhash64(text), {NUM_FOLDS}))"
        )
    )


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Compute document frequencies by fold and class for each word that is short enough for a dictionary.

    Additional columns sum those counts over all words with the same stem.
    """
    columns = [
        f"{label}_{fold}"
        for fold in range(NUM_FOLDS)
        for label in ("ordinary", "toxic")
    ]

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            for rows, words in word_chunks(batch["text"], NON_ALPHANUMERIC, lower=True):
                counts = np.zeros((len(columns), len(words.vocabulary)), np.int32)
                for column, ids in zip(
                    column_indices[rows], _distinct_ids(words), strict=True
                ):
                    counts[column, ids] += 1
                yield pa.record_batch(
                    [pa.array(words.vocabulary, pa.binary()), *counts],
                    ["word", *columns],
                )

    partial_counts = examples.mapInArrow(
        count_frequencies,
        ", ".join(["word binary", *(f"{name} int" for name in columns)]),
    )
    short_words = partial_counts.filter(f"length(word) <= {DICTIONARY_WORD_BYTES}")
    word_counts = short_words.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    stem_window = f"OVER (PARTITION BY substr(word, 1, {min(STEM_BYTES)}), substr(word, 1, {{}}))".format
    stem_exprs = {
        f"stem{size}_{name}": f"sum({name}) {stem_window(size)}"
        for size in STEM_BYTES
        for name in columns
    }
    return word_counts.select("*", *named_columns(**stem_exprs))


def _build_dictionaries(counts: DataFrame, folds: set[int]) -> tuple[str, str]:
    """Build dictionaries of the most discriminative toxic words and the most frequent ordinary words in `folds`."""
    stem_prefixes = [f"stem{size}_" for size in STEM_BYTES]
    columns = [
        prefix + label
        for prefix in ("", *stem_prefixes)
        for label in ("toxic", "ordinary")
    ]
    counts = counts.select(
        "word",
        *named_columns(
            **{name: " + ".join(f"{name}_{fold}" for fold in folds) for name in columns}
        ),
    )
    toxic_total, ordinary_total = counts.selectExpr(
        "coalesce(sum(toxic), 0)", "coalesce(sum(ordinary), 0)"
    ).first()
    toxic_prior = (toxic_total + 1) / (toxic_total + ordinary_total + 2)

    def significance_sql(prefix: str = "") -> str:
        return " + ".join(
            f"IF({count} = 0, 0, {count} * ln({count} / ({prefix}toxic + {prefix}ordinary) / {expected}D))"
            for count, expected in (
                (f"{prefix}toxic", toxic_prior),
                (f"{prefix}ordinary", 1 - toxic_prior),
            )
        )

    def exceeds_lift_sql(min_lift: float, prefix: str = "") -> str:
        return f"{prefix}toxic > {prefix}ordinary * {min_lift * toxic_prior / (1 - toxic_prior)}D"

    stem_conditions = (
        f"{exceeds_lift_sql(MIN_STEM_LIFT, prefix)} AND {significance_sql(prefix)} > {MIN_STEM_SIGNIFICANCE}"
        for prefix in stem_prefixes
    )
    is_toxic = f"{exceeds_lift_sql(MIN_LIFT)} AND ({significance_sql()} > {MIN_SIGNIFICANCE} OR {' OR '.join(stem_conditions)})"

    def select_top_words(condition: str, rank_expr: str) -> str:
        # Put the top-ranked words at the end of the dictionary, where matches are cheapest to encode.
        rows = (
            counts.filter(condition)
            .orderBy(expr(rank_expr).desc(), "word")
            .select("word")
            .take(DICTIONARY_WORDS)
        )
        return (
            b" ".join(row.word for row in reversed(rows))
            .decode(errors="replace")
            .lower()
        )

    return select_top_words(is_toxic, significance_sql()), select_top_words(
        f"ordinary > 0 AND NOT ({is_toxic})", "ordinary"
    )


def _grade_out_of_fold(
    examples: DataFrame, out_of_fold_dicts: list[tuple[str, str]]
) -> DataFrame:
    """Return the label and `grades` of each example that has words, using dictionaries trained on the other folds."""
    graders = [
        WorkerSingleton(examples.sparkSession, _CompressionGrader, *dictionaries)
        for dictionaries in out_of_fold_dicts
    ]

    def grade_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                rows = batch.filter(folds == fold)
                grades = pa.array(
                    graders[fold].get().grades(rows["text"]), pa.list_(pa.int8())
                )
                yield pa.record_batch({"toxic": rows["toxic"], "grades": grades})

    # Keep each partition to a single fold, so that a task compresses each word with only one pair of dictionaries.
    partitions_per_fold = math.ceil(
        examples.sparkSession.sparkContext.defaultParallelism / NUM_FOLDS
    )
    partition_id = expr(
        f"int(fold * {partitions_per_fold} + pmod(xxhash64(1, text), {partitions_per_fold}))"
    )
    partitioned = examples.repartitionById(
        NUM_FOLDS * partitions_per_fold, partition_id
    )
    return partitioned.mapInArrow(
        grade_batches, "toxic int, grades array<tinyint>"
    ).filter("size(grades) > 0")


def _fit_grade_weights(graded: DataFrame) -> tuple[float, ...]:
    """Return the log-likelihood ratio of each grade in toxic versus ordinary text."""
    counts = np.zeros((2, _SAVINGS * _COSTS))
    for toxic, grade, count in (
        graded.select("toxic", explode("grades"))
        .groupBy("toxic", "col")
        .count()
        .collect()
    ):
        counts[toxic, grade] = count
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    ordinary, toxic = counts / class_priors + _PRIOR_WINDOWS
    return tuple(np.log(toxic / ordinary).tolist())


def _fit_logistic_regression(
    graded: DataFrame, weights: tuple[float, ...]
) -> tuple[float, float]:
    """Fit the slope and intercept that map an evidence score to the log-odds of a toxic label."""

    @arrow_udf("double")
    def evidence_udf(grades: pa.Array) -> pa.Array:
        return pa.array(
            [
                _max_segment_score(np.take(weights, row.values.to_numpy()))
                for row in grades
            ],
            pa.float64(),
        )

    histogram = graded.select(
        F.round(evidence_udf("grades"), 2).alias("evidence"), "toxic"
    ).groupBy("evidence", "toxic")
    values, labels, counts = (
        np.array(sorted(histogram.count().collect()), float).reshape(-1, 3).T
    )
    features = np.column_stack([values, np.ones(len(values))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefs)
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(2)
        coefs += np.linalg.solve(
            hessian, features.T @ (counts * (labels - predicted)) - _RIDGE * coefs
        )
    return float(coefs[0]), float(coefs[1])
