"""Profile a table's uploads to detect anomalous files and renamed columns."""

from pyspark.sql import DataFrame

from driftwell.functions.numbers import finite_or_null
from driftwell.functions.syntax import let, literal, struct_of
from driftwell.operators.frames import join_null_safe, named_columns, with_computed
from driftwell.operators.latest import keep_latest
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.skew import join_groups
from driftwell.plans.ingest import ARRIVAL_ORDER
from driftwell.session import materialize, get_shuffle_partitions
from driftwell.sources.uploads import cells_to_text, parse_uploads, with_inferred_fields

ANOMALY_THRESHOLD = 4.0
MIN_RENAME_SCORE = 0.6
COLUMNS_PER_BLOCK = 500

# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_INTERDECILE_SIGMAS = 2.563
# Lower bound on each measure's spread, so minor differences are not flagged when a table's files are nearly identical.
_MIN_SPREAD = {
    "row_count": 0.35,
    "null_share": 0.08,
    "mean_value": 0.0,
    "mean_length": 0.25,
}
_MIN_RELATIVE_SPREAD = 0.05

_LETTERS = literal(r"\p{L}+")
_DIGITS = literal(r"\A-?\d+|\d+")
_PUNCTUATION = literal(r"[^\p{L}\p{N}]")


def profile_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per upload, with each column's statistics and a sample value's pattern hash in `profiles`."""
    # The pattern replaces runs of letters with "a" and runs of digits with "9", e.g. 2024-03-01 becomes 9-9-9.
    pattern_expr = f"regexp_replace(regexp_replace(get(texts, int(size(texts) / 2)), {_LETTERS}, 'a'), {_DIGITS}, '9')"
    mean_expr = (
        "aggregate(texts, 0D, (total, text) -> total + double(text) / size(texts))"
    )
    profile_expr = f"""struct(
        field.name AS name,
        size(texts) AS filled,
        IF(field.type IN ('long', 'double'), {let("mean", mean_expr, finite_or_null("mean"))}, NULL) AS mean_value,
        try_divide(aggregate(texts, 0D, (total, text) -> total + length(text)), size(texts)) AS mean_length,
        crc32({pattern_expr}) AS pattern)"""
    non_null_values = f"array_compact({cells_to_text('column.cells')})"
    profiles_expr = f"zip_with(fields, columns, (field, column) -> {let('texts', non_null_values, profile_expr)})"
    return materialize(
        with_inferred_fields(parse_uploads(uploads)).select(
            "upload_id",
            "full_name",
            "status",
            "row_count",
            *named_columns(arrival=struct_of(ARRIVAL_ORDER), profiles=profiles_expr),
        )
    )


def score_upload_anomalies(
    upload_profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each upload against its table's baseline and report the measure that deviates most.

    The measures are the row count (on a log scale) and each column's null rate and mean value or string length.
    The score is an absolute robust z-score around the table's median, scaled down for files with fewer values than
    usual because their means are noisier. The spread is widened for measures that appear in few uploads.

    Unreadable files are flagged as unusual with a null score. Files with nothing to compare against get a null
    flag and a null score.
    """
    group_keys = ["full_name", "column_name", "measure"]
    measures = _unpivot_measures(upload_profiles)
    measure_stats = measures.groupBy(*group_keys).agg(
        *named_columns(
            peers="count(1)",
            deciles="percentile_approx(level, array(0.1, 0.5, 0.9))",
            usual_support="percentile_approx(support, 0.5)",
        )
    )
    min_spread_entries = ", ".join(
        f"'{measure}', {min_spread}D" for measure, min_spread in _MIN_SPREAD.items()
    )
    spread_expr = f"""greatest((deciles[2] - deciles[0]) / {_INTERDECILE_SIGMAS}, map({min_spread_entries})[measure],
        {_MIN_RELATIVE_SPREAD} * abs(deciles[1]), 1e-9) * sqrt((peers + 1) / (peers - 1))"""
    baselines = broadcast_if_small(materialize(measure_stats.filter("peers > 1")))
    scored = join_null_safe(measures, baselines, group_keys, "inner").select(
        *("upload_id", "measure", "column_name", "observed"),
        *named_columns(
            anomaly_score=f"abs(level - deciles[1]) / ({spread_expr}) * sqrt(least(support / usual_support, 1))",
            usual="IF(measure = 'row_count', round(exp(deciles[1])), deciles[1])",
        ),
    )
    top_scores = keep_latest(scored, ["upload_id"], ["anomaly_score"])
    return upload_profiles.join(top_scores, "upload_id", "left").selectExpr(
        *("upload_id", "full_name", "status", "row_count"),
        f"status != 'ok' OR anomaly_score >= {threshold} AS is_unusual",
        *("anomaly_score", "measure", "column_name", "observed", "usual"),
    )


def suggest_renames(
    upload_profiles: DataFrame, min_score: float = MIN_RENAME_SCORE
) -> DataFrame:
    """For each column added after a table's first upload, suggest the older column it most likely replaces.

    A renamed column appears in place of the old one, so the candidates are the table's older columns that are missing
    from the new column's first file. The score is a weighted sum of name similarity, value similarity and matching
    column position, penalized by the fraction of the new column's files that contain both columns.
    """
    column_profiles = upload_profiles.selectExpr(
        "*", "profiles.name AS beside", "posexplode(profiles) AS (place, column)"
    )
    summaries = materialize(
        column_profiles.groupBy("full_name", *named_columns(name="column.name")).agg(
            *named_columns(
                debut="min(arrival)",
                # If one pattern has a majority, the median hash is that pattern's hash.
                traits="""struct(
                    percentile_approx(place, 0.5) AS place,
                    percentile_approx(column.mean_value, array(0.1, 0.5, 0.9)) AS deciles,
                    percentile_approx(column.mean_length, 0.5) AS length,
                    try_divide(count(column.mean_value), count_if(column.filled > 0)) > 0.5 AS is_numeric,
                    percentile_approx(column.pattern, 0.5) AS pattern)""",
            )
        )
    )
    pairs = with_computed(
        _pair_with_older_columns(summaries),
        value_similarity=_value_similarity("traits", "old.traits"),
    )
    # Name similarity is expensive, so first prune pairs that cannot reach min_score even with identical names.
    viable_pairs = pairs.filter(f"{_rename_score('1D')} >= {min_score}")
    scored = with_computed(
        viable_pairs, name_similarity=_name_similarity("name", "old.name")
    ).selectExpr(
        "full_name",
        "old.name AS old_column",
        "name AS new_column",
        "debut.upload_id AS first_upload_id",
        *("name_similarity", "value_similarity"),
        f"{_rename_score('name_similarity')} AS likeness",
    )
    upload_columns = column_profiles.selectExpr(
        "upload_id AS first_upload_id", "column.name AS old_column"
    )
    candidates = materialize(
        scored.filter(f"likeness >= {min_score}")
        .join(upload_columns, upload_columns.columns, "left_anti")
        .select(scored.columns)
    )
    suggestions = (
        column_profiles.selectExpr("full_name", "column.name AS new_column", "beside")
        .join(broadcast_if_small(candidates), ["full_name", "new_column"])
        .groupBy(*candidates.columns)
        .agg(
            *named_columns(
                upload_count="count(1)",
                shared_uploads="count_if(array_contains(beside, old_column))",
            )
        )
        .selectExpr(
            "* EXCEPT (likeness)",
            "likeness * (1 - shared_uploads / upload_count) AS score",
        )
    )
    return keep_latest(
        suggestions.filter(f"score >= {min_score}"),
        ["full_name", "new_column"],
        ["score"],
    )


def _pair_with_older_columns(summaries: DataFrame) -> DataFrame:
    """Self-join the summaries to pair each column with every older column (`old`) of the same table.

    A table's columns are hashed into blocks of about COLUMNS_PER_BLOCK, and each pair of blocks gets its own join key.
    This spreads a table with many column names across tasks and avoids collecting its column history into one row.
    """
    table_stats = materialize(
        summaries.groupBy("full_name").agg(
            *named_columns(members="count(1)", start="min(debut)")
        )
    )
    num_blocks = f"ceil(members / {COLUMNS_PER_BLOCK})"
    block_id = f"pmod(xxhash64(name), {num_blocks})"
    all_block_ids = f"explode(sequence(0L, {num_blocks} - 1))"
    with_stats = join_groups(summaries, table_stats, ["full_name"], spread_by="name")
    new_columns = with_stats.filter("debut > start").select(
        *summaries.columns, *named_columns(new_block=block_id, old_block=all_block_ids)
    )
    old_columns = with_stats.select(
        "full_name",
        *named_columns(
            old="struct(name, debut, traits)",
            new_block=all_block_ids,
            old_block=block_id,
        ),
    )
    # The join expands a small input into many pairs, so set the partition count instead of relying on input size.
    join_keys = ["full_name", "new_block", "old_block"]
    num_partitions = get_shuffle_partitions(summaries.sparkSession)
    pairs = new_columns.repartition(num_partitions, *join_keys).join(
        old_columns.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter("old.debut < debut")


def _unpivot_measures(upload_profiles: DataFrame) -> DataFrame:
    """Unpivot to one row per upload and measure. `level` is the value used for scoring, `support` its sample size."""
    row_counts = upload_profiles.select(
        "upload_id",
        "full_name",
        *named_columns(
            column_name="string(NULL)",
            measure="'row_count'",
            observed="double(row_count)",
            support="1L",
        ),
    )
    column_measures = upload_profiles.selectExpr("*", "inline(profiles)").selectExpr(
        "upload_id",
        "full_name",
        "name",
        """stack(3, 'null_share', 1 - filled / row_count, row_count,
            'mean_value', mean_value, bigint(filled),
            'mean_length', IF(mean_value IS NULL, mean_length, NULL), bigint(filled))""",
    )
    measures = row_counts.union(column_measures).filter("observed IS NOT NULL")
    return measures.selectExpr(
        "*", "IF(measure = 'row_count', ln(observed), observed) AS level"
    )


def _rename_score(name_similarity: str) -> str:
    """Build a SQL expression for a column pair's rename score, from 0 to 1. Requires a `value_similarity` column."""
    return f"0.45 * {name_similarity} + 0.4 * value_similarity + 0.15 * int(traits.place = old.traits.place)"


def _name_similarity(name: str, other_name: str) -> str:
    """Build a SQL expression for the Levenshtein similarity of two names, from 0 to 1.

    Case and punctuation are ignored. A name of three or more characters contained in the other scores at least 0.8.
    """
    a, b = (
        f"regexp_replace(lower({expr}), {_PUNCTUATION}, '')"
        for expr in (name, other_name)
    )
    normalized_distance = (
        f"levenshtein({a}, {b}) / greatest(length({a}), length({b}), 1)"
    )
    is_substring = f"least(length({a}), length({b})) >= 3 AND (contains({a}, {b}) OR contains({b}, {a}))"
    return f"greatest(1 - {normalized_distance}, IF({is_substring}, 0.8D, 0D))"


def _value_similarity(new: str, old: str) -> str:
    """Build a SQL expression for the similarity of two columns' values, from 0 to 1.

    Numeric columns are compared by the median of their per-upload means, string columns by pattern and length.
    Mismatched types and columns without values score 0.
    """
    spread_expr = f"greatest({old}.deciles[2] - {old}.deciles[0], 0.25 * abs({old}.deciles[1]), 1e-9)"
    length_ratio = f"(least({new}.length, {old}.length) + 1) / (greatest({new}.length, {old}.length) + 1)"
    return f"""CASE
        WHEN {new}.is_numeric AND {old}.is_numeric
            THEN 1 / (1 + pow(({new}.deciles[1] - {old}.deciles[1]) / {spread_expr}, 2))
        WHEN NOT {new}.is_numeric AND NOT {old}.is_numeric THEN (int({new}.pattern = {old}.pattern) + {length_ratio}) / 2
        ELSE 0D END"""
