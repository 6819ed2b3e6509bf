"""Group documents by the Jaccard similarity of their word shingles, using an exact join on PartEnum signatures.

Only the connected components are needed, so two sets that are already connected need not be compared:

1. Identical texts are deduplicated into one set. A set is pruned if it shares too few shingles to reach the threshold.
2. Each set is compared with one pivot per signature. This connects a cluster of near duplicates in linear work.
3. Sets are pruned again, now by the shingles that occur outside their component. Any two remaining sets that share a
   signature and are still in different components are compared, so no edge is missed. Pairs are never materialized: a
   set probes the blocks that contain its signatures, and its overlaps are counted against a whole block at once.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, least

from driftwell.llm.partenum import compute_signatures
from driftwell.llm.shared_keys import find_shared_keys
from driftwell.llm.steps import (
    nest_row,
    hint_shuffle_hash,
    store,
    stored_result,
    total,
    unnest_row,
)
from driftwell.llm.words import (
    find_matching_indices,
    offsets_from_sizes,
    slice_by_budget,
    window_hashes,
    word_chunks,
)
from driftwell.operators.components import connected_components
from driftwell.operators.frames import join_null_safe, named_columns
from driftwell.operators.skew import join_groups
from driftwell.session import get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SHINGLES_PER_BLOCK = 500_000
VISITORS_PER_SALT = 500

_TEXT_KEY = ["text_hash", "text_check"]
_SHINGLES_PER_CHUNK = 1 << 20
_EDGES_PER_BATCH = 100_000


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document: doc_id, `n_shingles`, and `component_id`, the smallest doc_id in its component.

    Words are separated by ASCII whitespace, with A to Z lowercased. A document's set contains the 64-bit hashes of its
    distinct runs of `shingle_words` words; a shorter document is a single shingle. Two documents match if the Jaccard
    similarity of their sets (intersection over union) is at least `threshold`.

    Texts are never truncated. A text that is null or has no words matches nothing. Duplicate rows and rows that share
    a doc_id count as separate documents. A row with a null doc_id is matched like any other, and `component_id` is
    null only if every doc_id in the component is null.
    """
    return _assign_groups(documents, threshold, shingle_words).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group found by `find_near_duplicate_groups`.

    If several tie, only one is kept. Documents without words are always kept.
    """
    join_keys = ["doc_id", *_TEXT_KEY]
    representatives = _assign_groups(documents, threshold, shingle_words).filter(
        "is_first"
    )
    representatives = store(
        representatives.groupBy(*join_keys).agg(
            *named_columns(is_tied="count(*) > 1 AND max(n_shingles) > 0")
        )
    )
    rows = nest_row(documents).select(
        "row", col("row.doc_id").cast("long").alias("doc_id"), *_text_key("row.text")
    )
    deduplicated = join_null_safe(
        rows,
        hint_shuffle_hash(representatives.filter("NOT is_tied")),
        join_keys,
        "left_semi",
    )
    if not (tied_keys := representatives.filter("is_tied")).isEmpty():
        tied_rows = join_null_safe(rows, tied_keys, join_keys, "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy(*join_keys).agg(
                *named_columns(row="min_by(row, to_json(row))")
            )
        )
    return unnest_row(deduplicated)


@stored_result
def _assign_groups(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's doc_id, text key, `n_shingles`, `component_id`, and whether it `is_first` in its group."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(shingle_set)
                for _, sets in _shingle_sets(texts, shingle_words)
                for shingle_set in sets
            ],
            pa.int64(),
        )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), "text", *_text_key("text")
    )
    rows = store(
        texts.select("doc_id", *_TEXT_KEY, count_shingles("text").alias("n_shingles"))
    )
    by_text = rows.filter("n_shingles > 0").groupBy(*_TEXT_KEY)
    distinct_texts = store(
        by_text.agg(
            *named_columns(
                doc_id="min(doc_id)", size="max(n_shingles)", members="count(*)"
            )
        )
    )

    sets = store(
        _build_candidate_sets(texts, distinct_texts, threshold_ratio, shingle_words)
    )
    representatives = store(
        _find_group_representatives(
            distinct_texts, sets, _find_components(sets, threshold_ratio)
        )
    )
    return join_groups(
        rows, representatives, _TEXT_KEY, spread_by="doc_id", how="left"
    ).select(
        *rows.columns,
        *named_columns(
            component_id="coalesce(leader.doc_id, doc_id)",
            is_first="leader IS NULL OR (leader.doc_id <=> doc_id AND leader.text_hash = text_hash)",
        ),
    )


def _text_key(text: str) -> list[Column]:
    return named_columns(
        text_hash=f"xxhash64({text})", text_check=f"xxhash64(1, {text})"
    )


def _shingle_sets(
    texts: pa.Array, length: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield the sorted hashes of each text's distinct shingles, one chunk of rows at a time."""
    for row_slice, words in word_chunks(texts, lower=True):
        hashes, sets = words.hashes(), []
        for word_hashes, shingles in zip(
            words.by_text(hashes),
            words.by_text(window_hashes(hashes, length)),
            strict=True,
        ):
            if len(word_hashes) < length:
                sets.append(window_hashes(word_hashes, length)[:1])
            else:
                sorted_shingles = np.sort(shingles[: len(word_hashes) - length + 1])
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        yield row_slice, sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = offsets_from_sizes([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *arrays])
    )


def _build_candidate_sets(
    texts: DataFrame, distinct_texts: DataFrame, share: Fraction, shingle_words: int
) -> DataFrame:
    """Return the `shingles` of each distinct text that could match another at the Jaccard threshold `share`.

    Sets with the smallest fraction of unshared shingles get the lowest `node` ids. They are the most likely
    originals in a cluster, which makes them the best pivots.
    """

    def extract_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice, sets in _shingle_sets(batch["text"], shingle_words):
            owners = np.repeat(
                batch["text_hash"][row_slice].to_numpy(),
                [len(shingle_set) for shingle_set in sets],
            )
            yield np.column_stack([owners, np.concatenate(sets)])

    @arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                shingle_set
                for _, sets in _shingle_sets(column, shingle_words)
                for shingle_set in sets
            ]
        )

    shared_shingles = find_shared_keys(
        texts.select("text_hash", "text"),
        extract_entries,
        total(distinct_texts, "size * members"),
    )
    candidates = store(
        _filter_by_overlap_bound(
            distinct_texts.drop("members"), "text_hash", shared_shingles, share
        )
    )
    candidate_texts = join_null_safe(
        texts, hint_shuffle_hash(candidates), ["doc_id", *_TEXT_KEY], "inner"
    ).dropDuplicates(_TEXT_KEY)
    uniqueness_expr = "(size - shared) * 127 div size"
    nodes = candidate_texts.select(
        "*",
        *named_columns(
            node=f"shiftleft({uniqueness_expr}, 56) + monotonically_increasing_id()"
        ),
    )
    return nodes.select(
        "node", *candidates.columns, compute_shingles("text").alias("shingles")
    )


def _filter_by_overlap_bound(
    sets: DataFrame, owner: str, shared: DataFrame, share: Fraction
) -> DataFrame:
    """Keep the sets whose owner shares enough shingles to meet the threshold. Adds `shared`, an upper bound on the
    overlap with another owner's set, and `reach`, the maximum size of a matching set under that bound.
    """
    shared_counts = shared.groupBy(col("owner").alias(owner)).agg(
        *named_columns(shared="count(*)")
    )
    owner_stats = store(
        sets.groupBy(owner)
        .agg(*named_columns(members="count(*)"))
        .join(shared_counts, owner)
    )
    bounded = join_groups(sets, owner_stats, [owner], spread_by="text_check").drop(
        "members"
    )
    numerator, denominator = share.as_integer_ratio()
    bounded = bounded.withColumn("shared", least("shared", "size")).filter(
        f"{denominator} * shared >= {numerator} * size"
    )
    return bounded.select(
        "*",
        *named_columns(
            reach=f"shared * {numerator + denominator} div {numerator} - size"
        ),
    )


def _find_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    singletons = sets.withColumn("component", sets.node)
    labels = connected_components(
        _links(_visits_to_pivots(sets, share), singletons, share)
    )
    grouped = sets.drop("shared", "reach").join(labels, "node", "left")
    grouped = grouped.withColumn("component", coalesce("component", "node"))
    shared_shingles = find_shared_keys(
        grouped.select("component", "shingles"), _component_entries, total(sets, "size")
    )
    candidates = store(
        _filter_by_overlap_bound(grouped, "component", shared_shingles, share)
    )
    if candidates.isEmpty():
        return labels
    edges = store(
        _links(_route_cross_component_probes(candidates, share), candidates, share)
    )
    return labels if edges.isEmpty() else connected_components(edges.union(labels))


def _component_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    sizes = batch["shingles"].value_lengths().to_numpy()
    for row_slice in slice_by_budget(sizes, _SHINGLES_PER_CHUNK):
        owners = np.repeat(batch["component"][row_slice].to_numpy(), sizes[row_slice])
        yield np.column_stack(
            [owners, batch["shingles"][row_slice].flatten().to_numpy()]
        )


def _explode_signatures(sets: DataFrame, share: Fraction, *columns: str) -> DataFrame:
    """Return one row per set and `signature`, with the given columns."""

    @arrow_udf("array<long>")
    def compute_batch_signatures(
        shingles: pa.Array, max_match_sizes: pa.Array
    ) -> pa.Array:
        return _to_list_array(
            [
                compute_signatures(shingle_set.values.to_numpy(), share, max_size)
                for shingle_set, max_size in zip(shingles, max_match_sizes.to_pylist())
            ]
        )

    with_signatures = store(
        sets.select(
            *columns, compute_batch_signatures("shingles", "reach").alias("signatures")
        )
    )
    return with_signatures.select(*columns, explode("signatures").alias("signature"))


@stored_result
def _visits_to_pivots(sets: DataFrame, share: Fraction) -> DataFrame:
    """Route each set to the pivot (lowest node) of each of its signatures. Hot pivots are replicated across blocks."""
    signatures = _explode_signatures(sets, share, "node")
    buckets = store(
        signatures.groupBy("signature")
        .agg(*named_columns(pivot="min(node)", members="count(*)"))
        .filter("members > 1")
    )
    probes = join_groups(signatures, buckets, ["signature"], spread_by="node").filter(
        "node != pivot"
    )
    probes = _assign_blocks(
        probes.select("node", "pivot").distinct(), "pivot", _salts("count(*)", sets)
    )
    build_side = probes.selectExpr("block", "pivot", "false").distinct()
    return probes.selectExpr("block", "node", "true AS is_visitor").union(build_side)


@stored_result
def _route_cross_component_probes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Route each set to the blocks where another component has a matching signature and a compatible set size.

    A signature's largest component is only on the build side. Sets are assigned to blocks by the largest component of
    their most frequent signature, which co-locates a cluster of related sets even when no edges connect them.
    """
    signatures = _explode_signatures(sets, share, "node", "component", "size", "reach")
    component_stats = signatures.groupBy("signature", "component").agg(
        *named_columns(members="count(*)", size="min(size)", reach="max(reach)")
    )
    buckets = component_stats.groupBy("signature").agg(
        *named_columns(
            members="sum(members)",
            components="count(*)",
            largest="max(struct(members, component)).component",
            least_size="min(size)",
            most_reach="max(reach)",
        )
    )
    candidates = join_groups(
        signatures,
        store(buckets.filter("components > 1")),
        ["signature"],
        spread_by="node",
    )
    candidates = store(candidates.filter("reach >= least_size AND size <= most_reach"))
    clusters = candidates.groupBy("node", "size").agg(
        *named_columns(family="max(struct(members, largest)).largest")
    )
    build_side = _assign_blocks(
        clusters, "family", f"sum(size) / {SHINGLES_PER_BLOCK}"
    ).select("block", "node")

    num_salts_expr = _salts("members", sets)
    block_stats = (
        candidates.join(build_side, "node")
        .groupBy("signature", "block", "members")
        .agg(
            *named_columns(
                host_size="min(size)",
                host_reach="max(reach)",
                lowest="min(IF(component = largest, -1, component))",
            )
        )
    )
    block_stats = block_stats.selectExpr(
        "* EXCEPT (members)", f"explode(sequence(0, {num_salts_expr} - 1)) AS salt"
    )
    probe_side = candidates.filter("component != largest").selectExpr(
        "*", f"pmod(xxhash64(node), {num_salts_expr}) AS salt"
    )
    probes = probe_side.join(block_stats, ["signature", "salt"])
    probes = probes.filter(
        "lowest < component AND size <= host_reach AND host_size <= reach"
    ).select("block", "node")
    return (
        probes.distinct()
        .selectExpr("*", "true AS is_visitor")
        .union(build_side.selectExpr("*", "false"))
    )


def _salts(num_probes_expr: str, sets: DataFrame) -> str:
    """Return SQL for the number of salts needed for a probe count, capped at the number of shuffle partitions."""
    return f"least(ceil({num_probes_expr} / {VISITORS_PER_SALT}), {get_shuffle_partitions(sets.sparkSession)})"


def _assign_blocks(nodes: DataFrame, key: str, num_blocks_expr: str) -> DataFrame:
    """Hash-partition each key's nodes into the number of blocks given by the aggregate `num_blocks_expr`."""
    nodes = store(nodes)
    counts = store(
        nodes.groupBy(key).agg(
            *named_columns(members="count(*)", blocks=f"ceil({num_blocks_expr})")
        )
    )
    block_columns = named_columns(
        block=f"xxhash64({key}, pmod(xxhash64(node), blocks))"
    )
    return join_groups(nodes, counts, [key], spread_by="node").select(
        *nodes.columns, *block_columns
    )


def _links(visits: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Return edges (source, target) between the components of matching probe-side and build-side sets in each block."""
    numerator, denominator = share.as_integer_ratio()

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_block, edges = None, set()
        for (block, is_probe), rows in itertools.groupby(
            _iter_set_rows(batches), key=itemgetter(0, 1)
        ):
            if not is_probe:
                indexed_block = block
                index = _ShingleIndex(*zip(*(row[2:] for row in rows)))
            elif block == indexed_block:
                for _, _, component, shingles in rows:
                    overlaps = index.overlaps(shingles)
                    matches = index.components[
                        (numerator + denominator) * overlaps
                        >= numerator * (index.sizes + len(shingles))
                    ]
                    edges.update(
                        (component, target)
                        for target in matches.tolist()
                        if target != component
                    )
                    if len(edges) > _EDGES_PER_BATCH:
                        yield _flush_edges(edges)
        yield _flush_edges(edges)

    routed_sets = sets.join(hint_shuffle_hash(visits), "node").select(
        "block", "is_visitor", "component", "shingles"
    )
    build_side_first = routed_sets.repartition("block").sortWithinPartitions(
        "block", "is_visitor"
    )
    return build_side_first.mapInArrow(probe_blocks, "source long, target long")


class _ShingleIndex:
    """Inverted index from each shingle to the sets in one block that contain it."""

    def __init__(self, components: tuple[int, ...], sets: tuple[np.ndarray, ...]):
        self.components = np.array(components)
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self._shingles, self._holders = (
            shingles[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of `shingles` with each indexed set."""
        return np.bincount(
            self._holders[find_matching_indices(shingles, self._shingles)[1]],
            minlength=len(self.sizes),
        )


def _iter_set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *scalar_columns, sets = batch.columns
        yield from zip(
            *(column.to_pylist() for column in scalar_columns),
            (shingle_set.values.to_numpy() for shingle_set in sets),
        )


def _flush_edges(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    sources, targets = np.array(list(edges), np.int64).reshape(-1, 2).T
    edges.clear()
    return pa.record_batch({"source": sources, "target": targets})


def _find_group_representatives(
    distinct_texts: DataFrame, sets: DataFrame, labels: DataFrame
) -> DataFrame:
    """For each distinct text, return the doc_id and text hash of its group's first document as `leader`."""
    sort_key_expr = "struct(doc_id IS NULL AS is_nameless, doc_id, text_hash)"
    connected_nodes = store(
        sets.select("node", "doc_id", *_TEXT_KEY).join(labels, "node")
    )
    components = store(
        connected_nodes.groupBy("component").agg(
            *named_columns(leader=f"min({sort_key_expr})", members="count(*)")
        )
    )
    representatives = join_groups(
        connected_nodes, components, ["component"], spread_by="node"
    ).select(*_TEXT_KEY, "leader")
    leader_columns = named_columns(leader=f"coalesce(leader, {sort_key_expr})")
    return distinct_texts.join(representatives, _TEXT_KEY, "left").select(
        *_TEXT_KEY, "members", *leader_columns
    )
