"""Ordered window functions that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here a hot key is range-partitioned into slices by its sort
order. Windows run within each slice, and one summary row per slice carries running aggregates and lag/lead values
across the boundaries. Sampling only determines the boundaries: any choice of them gives the same, exact result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from driftwell.functions.syntax import column_list, struct_of
from driftwell.operators.frames import join_null_safe, named_columns
from driftwell.session import materialize

ROWS_PER_PROBE = 1_000
ROWS_PER_SLICE = 100_000
MAX_RANGE_BOUNDARIES = 2**15 - 1

_SAMPLES_PER_BOUNDARY = 20
# SQL templates that merge a slice's running aggregate with that of the preceding slices.
_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def sample_for_boundaries(rows: DataFrame) -> DataFrame:
    """Sample rows for `RangePartitionedWindow` to choose its boundaries. Call this before any expensive parsing."""
    return rows.sample(1 / ROWS_PER_PROBE, seed=0)


class RangePartitionedWindow:
    """A window partitioned by `keys` and sorted by ascending `order`, which must be unique within a key.

    The constructor runs a small job on `sample_df`, the output of `sample_for_boundaries`, to detect hot keys.
    """

    def __init__(self, sample_df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._position = struct_of(order)
        self._cuts = self._find_cuts(sample_df)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def collapse(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate to one row per key and sort position, which makes the order unique.

        Without hot keys, this aggregation and the subsequent windows share one shuffle. It uses a hash of the key,
        kept as `_key_hash`, because Spark does not reuse a partitioning on floating-point columns between the two.
        """
        hashed = rows.select(
            "*", *named_columns(_key_hash=f"xxhash64({column_list(self.keys)})")
        )
        partitioned = hashed if self.is_sliced else hashed.repartition("_key_hash")
        return partitioned.groupBy("_key_hash", *self.keys, *self.order).agg(
            *named_columns(**aggregates)
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        running: Mapping[str, tuple[str, str]] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns. Each keyword argument maps output column names to their definitions.

        `running` takes ("sum" | "min" | "max", expression), aggregated up to and including the current row.
        `previous` (lag) and `following` (lead) evaluate an expression on the adjacent row, or give null without one.
        """
        running = running or {}
        neighbours = {name: ("lag", value) for name, value in (previous or {}).items()}
        neighbours |= {
            name: ("lead", value) for name, value in (following or {}).items()
        }
        if self.is_sliced:
            return self._scan_slices(rows, running, neighbours)
        keys = ["_key_hash", *self.keys] if "_key_hash" in rows.columns else self.keys
        return rows.select("*", *_windows(keys, self.order, running, neighbours))

    def runs(self, rows: DataFrame, value: str) -> DataFrame:
        """Return the first row of each run of consecutive rows with an equal `value` (gaps and islands).

        Adds `run_no` (1-based within the key), `run_length`, and structs of the order columns for the run's
        last row (`run_last`) and the row after it (`run_next`).
        """
        windowed = self.scan(
            rows.select("*", *named_columns(_value=f"struct({value})")),
            running={"_row_no": ("sum", "1")},
            previous={"_before": "_value"},
            following={"_after": "_value", "_next": self._position},
        )
        run_boundaries = windowed.select(
            *rows.columns,
            "_row_no",
            *named_columns(
                _starts="_value IS DISTINCT FROM _before",
                _end=f"IF(_value <=> _after, NULL, struct(_row_no, {self._position} AS _last, _next))",
            ),
        ).filter("_starts OR _end IS NOT NULL")
        paired = self.scan(
            run_boundaries,
            running={"run_no": ("sum", "int(_starts)")},
            following={"_later_end": "_end"},
        )
        end = "coalesce(_end, _later_end)"
        return paired.filter("_starts").select(
            *rows.columns,
            "run_no",
            *named_columns(
                run_length=f"{end}._row_no - _row_no + 1",
                run_last=f"{end}._last",
                run_next=f"{end}._next",
            ),
        )

    def _find_cuts(self, sample_df: DataFrame) -> DataFrame | None:
        """Return one row per hot key with its sorted range boundaries, at most MAX_RANGE_BOUNDARIES in total."""
        points = sample_df.select(*self.keys, *named_columns(_at=self._position))
        points_per_slice = ROWS_PER_SLICE / ROWS_PER_PROBE
        hot_keys = (
            points.groupBy(*self.keys).count().filter(f"count > {points_per_slice}")
        )
        hot_point_count = hot_keys.agg(F.sum("count")).first()[0]
        if not hot_point_count:
            return None
        # Oversample and take every n-th point to get evenly sized slices.
        fraction = min(
            1.0,
            _SAMPLES_PER_BOUNDARY
            * min(1 / points_per_slice, MAX_RANGE_BOUNDARIES / 2 / hot_point_count),
        )
        candidates = join_null_safe(
            points.sample(fraction, seed=1), hot_keys, self.keys, "left_semi"
        )
        stride = min(_SAMPLES_PER_BOUNDARY, math.ceil(points_per_slice))
        boundaries = f"array_distinct(filter(sort_array(collect_list(_at)), (point, n) -> (n + 1) % {stride} = 0))"
        per_key = (
            candidates.limit(MAX_RANGE_BOUNDARIES * stride)
            .groupBy(*self.keys)
            .agg(*named_columns(_cuts=boundaries))
        )
        return materialize(per_key.filter("size(_cuts) > 0"))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, by binary search. Unsplit keys get null."""
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(MAX_RANGE_BOUNDARIES.bit_length()))
        )
        search_expr = f"""aggregate(array({steps}), 0,
            (found, step) -> IF(try_element_at(_cuts, found + step) <= {self._position}, found + step, found))"""
        joined = join_null_safe(rows, broadcast(self._cuts), self.keys, "left")
        return joined.select(
            *rows.columns,
            *named_columns(_slice=f"IF(_cuts IS NULL, NULL, {search_expr})"),
        )

    def _scan_slices(
        self, rows: DataFrame, running: Mapping, neighbours: Mapping
    ) -> DataFrame:
        # Materialize because the rows are read twice and are usually expensive to recompute.
        sliced = materialize(self._with_slice(rows))
        slice_keys = [*self.keys, "_slice"]
        # Wrap values in a struct to distinguish a null lag/lead value from having no adjacent row in this slice.
        wrapped = {
            name: (offset_fn, f"struct({value} AS value)")
            for name, (offset_fn, value) in neighbours.items()
        }
        windowed = sliced.select(
            "*", *_windows(slice_keys, self.order, running, wrapped)
        )

        boundary_fns = {"lag": "max_by", "lead": "min_by"}
        slice_aggs = {
            name: f"{agg_fn}({value})" for name, (agg_fn, value) in running.items()
        }
        boundary_aggs = {
            name: f"{boundary_fns[offset_fn]}({value}, {self._position})"
            for name, (offset_fn, value) in wrapped.items()
        }
        summaries = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy(*slice_keys)
            .agg(*named_columns(**slice_aggs, **boundary_aggs))
        )
        carry_columns = _windows(
            self.keys,
            ["_slice"],
            {
                f"_carried_{name}": (agg_fn, name)
                for name, (agg_fn, _) in running.items()
            },
            {
                f"_carried_{name}": (offset_fn, name)
                for name, (offset_fn, _) in neighbours.items()
            },
            until="1 PRECEDING",
        )
        # Small enough to broadcast: at most one row per boundary, plus one per hot key.
        carried = broadcast(summaries.select(*slice_keys, *carry_columns))

        results = {
            name: _MERGE_EXPRS[agg_fn].format(name, f"_carried_{name}")
            for name, (agg_fn, _) in running.items()
        }
        results |= {
            name: f"coalesce({name}, _carried_{name}).value" for name in neighbours
        }
        return join_null_safe(windowed, carried, slice_keys, "left").select(
            *rows.columns, *named_columns(**results)
        )


def _windows(
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping,
    neighbours: Mapping,
    until: str = "CURRENT ROW",
) -> list[Column]:
    window = f"PARTITION BY {column_list(keys)} ORDER BY {column_list(order)}"
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"
    return named_columns(
        **{
            name: f"{agg_fn}({value}) OVER ({window} {frame})"
            for name, (agg_fn, value) in running.items()
        },
        **{
            name: f"{offset_fn}({value}) OVER ({window})"
            for name, (offset_fn, value) in neighbours.items()
        },
    )
