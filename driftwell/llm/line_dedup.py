"""Remove lines that duplicate an earlier line, exactly or within a few word edits. Only built-in functions are used.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007): lines within k edits become equal when up to k words are deleted from each. The deletion positions
determine the edit distance between two such lines. The join keys include them, so a line is compared only with the
earliest line for each key, avoiding an all-pairs comparison within a group.
"""

from pyspark.sql import DataFrame

from driftwell.functions.syntax import literal
from driftwell.llm.steps import (
    nest_row,
    hint_shuffle_hash,
    store,
    stored_result,
    unnest_row,
)
from driftwell.operators.frames import named_columns
from driftwell.operators.skew import join_groups, join_salted

MAX_EDITS = 1
MIN_WORDS = 5

_LINE_KEY = ["line_hash", "line_check"]
_WORD = literal(r"\S+")
# A document's sort key in the corpus. The hash distinguishes texts that share a doc_id.
_DOCUMENT_KEY_EXPRS = {
    "rank": f"coalesce(bigint(row.doc_id), {2**63 - 1}L)",
    "text_hash": "xxhash64(row.text)",
}
_LINE_POSITION = "struct(rank, text_hash, line_no)"


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, ordering lines by doc_id and then position.

    Returns the documents with the deduplicated `text`, the original `n_lines`, and the counts of removed duplicates as
    `n_exact` and `n_near`. Lines end at a line feed and are compared as sequences of words separated by ASCII
    whitespace. An edit inserts, deletes or replaces a word. Lines are near duplicates if both have at least `min_words`
    words and they are at most `max_edits` apart. Comparisons use the original input, so the earlier line may itself be
    removed. A line of n words has about n ** max_edits variants, each hashed in constant time regardless of its length.

    Lines without words are always kept. A null text stays null and has no lines. Rows with the same doc_id and text
    count as one document. Different texts with the same doc_id are ordered by their hash, and null doc_ids sort last.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    removals = hint_shuffle_hash(_find_lines_to_remove(documents, max_edits, min_words))
    joined = (
        _with_document_key(documents)
        .join(removals, list(_DOCUMENT_KEY_EXPRS), "left")
        .select("*", *named_columns(lines=_split_lines("row.text")))
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return unnest_row(
        joined,
        text=f"IF(removed IS NULL, row.text, array_join({retained_lines_expr}, '\\n'))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_exact="coalesce(array_size(removed) - n_near, 0)",
        n_near="coalesce(n_near, 0)",
    )


def word_edit_distance(left: str, right: str, max_distance: int) -> str:
    """Return SQL for the edit distance between two arrays, capped at `max_distance + 1`.

    Computes the dynamic programming table only within `max_distance` of the diagonal, one row per element of `left`.
    """
    band_width = 2 * max_distance + 1
    distance_cap = max_distance + 1

    def cost_from_previous_row(cell: int) -> str:
        substitution_cost = f"int(NOT (get({left}, step) <=> get({right}, step + {cell - max_distance})))"
        return f"least(band[{cell}] + {substitution_cost}, get(band, {cell + 1}) + 1)"

    def min_cost(cell: int) -> str:
        costs = (
            f"{cost_from_previous_row(source_cell)} + {cell - source_cell}"
            for source_cell in range(cell + 1)
        )
        return f"least({', '.join(costs)}, {distance_cap})"

    first_row = ", ".join(
        str(cell - max_distance if cell >= max_distance else distance_cap)
        for cell in range(band_width)
    )
    next_row = ", ".join(min_cost(cell) for cell in range(band_width))
    row_indices = f"transform({left}, (element, step) -> step)"
    last_row = f"aggregate({row_indices}, array({first_row}), (band, step) -> array({next_row}))"
    return f"coalesce(get({last_row}, size({right}) - size({left}) + {max_distance}), {distance_cap})"


def _with_document_key(documents: DataFrame) -> DataFrame:
    return nest_row(documents).select("row", *named_columns(**_DOCUMENT_KEY_EXPRS))


def _split_lines(text: str) -> str:
    return f"split({text}, '\\n')"


def _words(line: str) -> str:
    return f"regexp_extract_all({line}, {_WORD}, 0)"


@stored_result
def _find_lines_to_remove(
    documents: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each affected document's duplicate line numbers as `removed` and its near-duplicate count as `n_near`."""
    texts = _with_document_key(documents).select(*_DOCUMENT_KEY_EXPRS, "row.text")
    lines = texts.selectExpr(
        *_DOCUMENT_KEY_EXPRS, f"posexplode({_split_lines('text')}) AS (line_no, line)"
    )
    lines = lines.filter(f"line RLIKE {_WORD}").select(
        *named_columns(place=_LINE_POSITION, words=_words("line"))
    )
    segments_expr = (
        f"IF(size(words) >= {min_words}, {_segment_hashes(max_edits)}, NULL)"
    )
    key_columns = named_columns(
        line_hash="xxhash64(words)",
        line_check="xxhash64(1, words)",
        segments=segments_expr,
    )
    lines = store(lines.select("place", *key_columns))

    aggregations = named_columns(
        earliest="min(place)", members="count(*)", segments="first(segments)"
    )
    distinct_lines = store(lines.groupBy(*_LINE_KEY).agg(*aggregations))
    duplicate_groups = distinct_lines.filter("members > 1").drop("segments")
    exact_duplicates = join_groups(
        lines.drop("segments"), duplicate_groups, _LINE_KEY, spread_by="place"
    ).filter("place != earliest")
    removals = exact_duplicates.selectExpr("place.*", "false AS is_near")
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(texts, distinct_lines), max_edits
        )
        removals = removals.union(
            near_duplicates.selectExpr("place.*", "true AS is_near")
        )
    removal_aggregations = named_columns(
        removed="collect_set(line_no)",
        n_near="bigint(size(collect_set(IF(is_near, line_no, NULL))))",
    )
    return removals.groupBy(*_DOCUMENT_KEY_EXPRS).agg(*removal_aggregations)


def _segment_hashes(max_edits: int) -> str:
    """Return SQL for the segment hashes of `words`. Any line within `max_edits` shares at least one of them.

    When the shorter of two such lines is split into `max_edits + 1` segments, one appears unchanged in the other line,
    at a nearby offset (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = f"bigint(size(words) - {length_diff})"
        for segment_idx in range(max_edits + 1):
            start, end = (
                f"int({shorter_length} * {boundary} div {max_edits + 1})"
                for boundary in (segment_idx, segment_idx + 1)
            )
            remaining_segments = max_edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - remaining_segments),
                min(segment_idx, length_diff + remaining_segments) + 1,
            ):
                segment = (
                    f"slice(words, greatest({start} + {shift}, 0) + 1, {end} - {start})"
                )
                hashes.append(f"xxhash64({shorter_length}, {segment_idx}, {segment})")
    return f"array({', '.join(hashes)})"


@stored_result
def _find_candidate_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the earliest `place` and `words` of each distinct line that shares a segment. Only these need variants."""
    segments = distinct.selectExpr("earliest AS place", "explode(segments) AS segment")
    candidates = _filter_shared_keys(segments, "segment").select("place.*")
    candidates = store(
        candidates.groupBy(*_DOCUMENT_KEY_EXPRS).agg(
            *named_columns(wanted="collect_set(line_no)")
        )
    )
    lines = texts.join(hint_shuffle_hash(candidates), list(_DOCUMENT_KEY_EXPRS)).select(
        *_DOCUMENT_KEY_EXPRS, "wanted", *named_columns(lines=_split_lines("text"))
    )
    candidate_lines_expr = "inline(transform(wanted, line_no -> struct(line_no AS line_no, lines[line_no] AS line)))"
    return (
        lines.selectExpr(*_DOCUMENT_KEY_EXPRS, candidate_lines_expr)
        .distinct()
        .select(*named_columns(place=_LINE_POSITION, words=_words("line")))
    )


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    duplicate_keys = store(
        rows.groupBy(key).agg(*named_columns(members="count(*)")).filter("members > 1")
    )
    return join_groups(rows, duplicate_keys, [key], spread_by="place").drop("members")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a row per deletion of up to `max_edits` words, with the result's hash (`variant`) and positions (`gaps`).

    A sequence's hash is the XOR of its word hashes, each seeded with the word's position. A deletion shifts all later
    words left by one, so its effect on the hash is a running XOR over those words.
    """

    def word_hash(shift: int) -> str:
        return f"xxhash64(word, position - {shift})"

    words = lines.repartition("place").selectExpr(
        "place", "posexplode(words) AS (position, word)"
    )
    descending_window = "OVER (PARTITION BY place ORDER BY position DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {})".format
    hash_deltas = {
        f"change_{num_deleted}": f"{word_hash(num_deleted)} ^ bit_xor({word_hash(num_deleted - 1)} ^ {word_hash(num_deleted)}) "
        + descending_window("CURRENT ROW")
        for num_deleted in range(1, max_edits + 1)
    }
    line_hash_expr = (
        f"bit_xor({word_hash(0)}) {descending_window('UNBOUNDED FOLLOWING')}"
    )
    deletions = words.select(
        "place", "position", *named_columns(whole=line_hash_expr, **hash_deltas)
    )

    one_deleted = "struct(whole ^ change_1, array(position))"
    none_deleted = "struct(whole + 0, array())"
    initial_variants_expr = (
        f"IF(position = 0, array({one_deleted}, {none_deleted}), array({one_deleted}))"
    )
    variants = frontier = deletions.selectExpr(
        "place", f"inline({initial_variants_expr}) AS (variant, gaps)"
    )
    for num_deleted in range(2, max_edits + 1):
        gap_expr = f"position - {num_deleted - 1}"
        frontier = frontier.join(deletions, "place").filter(
            f"{gap_expr} >= get(gaps, {num_deleted - 2})"
        )
        frontier = frontier.select(
            "place",
            *named_columns(
                variant=f"variant ^ change_{num_deleted}",
                gaps=f"array_append(gaps, {gap_expr})",
            ),
        )
        variants = variants.union(frontier)
    return variants


@stored_result
def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each of the distinct `lines` that is within `max_edits` of an earlier one.

    Two lines with the same variant differ by their combined deletions, minus the gaps they have in `common`, which are
    substitutions. Each line is therefore indexed under every subset of its gaps, and probes each subset for lines with
    few enough deletions.
    """
    shared_variants = store(
        _filter_shared_keys(
            store(_generate_deletion_variants(lines, max_edits)), "variant"
        )
    )
    subsets = shared_variants.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset"
    ).select(
        "place",
        "variant",
        *named_columns(
            deleted="size(gaps)",
            common="filter(gaps, (gap, n) -> getbit(subset, n) = 1)",
        ),
    )
    allowed_deletions_expr = (
        f"sequence(size(common), {max_edits} - deleted + size(common))"
    )
    probe_keys = subsets.selectExpr(
        "place",
        f"explode(transform({allowed_deletions_expr}, n -> xxhash64(variant, n, common))) AS key",
    )
    index_keys = subsets.selectExpr(
        "xxhash64(variant, deleted, common) AS key", "place"
    )
    by_key = index_keys.unionByName(
        probe_keys.select("key"), allowMissingColumns=True
    ).groupBy("key")
    earliest_by_key = store(
        by_key.agg(*named_columns(earlier="min(place)", members="count(*)")).dropna()
    )
    pairs = join_groups(probe_keys, earliest_by_key, ["key"], spread_by="place").filter(
        "earlier < place"
    )

    pairs = store(pairs.select("place", "earlier").distinct())
    pairs_with_words = join_salted(
        pairs, lines.toDF("earlier", "earlier_words"), ["earlier"], spread_by="place"
    )
    distance_expr = word_edit_distance("words", "earlier_words", max_edits)
    return (
        pairs_with_words.join(lines, "place")
        .filter(f"{distance_expr} <= {max_edits}")
        .select("place")
    )
