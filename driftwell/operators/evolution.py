"""Bulk schema evolution, equivalent to loading the batches sequentially.

Each *batch* row has full_name (the target table), arrival (a struct that defines load order) and fields (each column's
name and type; null if the batch is unreadable). Whether a batch is accepted depends on earlier batches, but evolution
is additive, so a batch schema (its `shape`) stays accepted or rejected once decided. Only the first occurrence of each
batch schema that adds a column needs sequential processing. All batches are then validated in parallel against the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from driftwell.functions.names import fold_case_expression
from driftwell.operators.frames import named_columns, report_frame, with_computed
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.schemas import is_compatible_type_expr
from driftwell.session import materialize

SHAPES_PER_PASS = 1_000


def resolve_schemas(
    batches: DataFrame, existing_schemas: Mapping[str, Sequence[Mapping]] | None = None
) -> DataFrame:
    """Return each table's schema after all batches, as full_name and table_fields (name, type, added).

    `added` is the arrival of the batch that introduced the column, or null if the column predates these batches.
    `existing_schemas` maps existing tables to their table_fields.
    """
    arrival_type = batches.schema["arrival"].dataType.simpleString()
    fields_type = f"array<struct<name string, type string, added {arrival_type}>>"
    tables = [
        {"full_name": table, "table_fields": fields}
        for table, fields in (existing_schemas or {}).items()
    ]
    schemas_df = report_frame(
        batches.sparkSession, tables, f"full_name string, table_fields {fields_type}"
    )

    names_expr = f"transform(fields, field -> {fold_case_expression('field.name')})"
    batch_schemas_df = (
        batches.filter(
            f"array_size(array_distinct({names_expr})) = array_size({names_expr})"
        )
        .groupBy(
            "full_name",
            *named_columns(
                shape="transform(fields, field -> (field.name AS name, field.type AS type))"
            ),
        )
        .agg(*named_columns(arrival="min(arrival)"))
    )
    while True:
        schemas_df = materialize(
            _merge_earliest_schemas(batch_schemas_df, schemas_df, fields_type)
        )
        if schemas_df.filter("unfinished").isEmpty():
            return schemas_df.drop("unfinished")


def validate_batches(batches: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Add the table's resolved table_fields and an `accepted` flag for batches compatible with them."""
    is_valid = f"size(array_except(fields.name, table_fields.name)) = 0 AND NOT {_has_schema_conflict('fields', 'table_fields')}"
    joined_df = batches.join(broadcast_if_small(schemas_df), "full_name", "left")
    return joined_df.selectExpr("*", f"coalesce({is_valid}, false) AS accepted")


def with_drift(validated_df: DataFrame) -> DataFrame:
    """Add `drift`: each batch's differences from the table schema just before it, or null if there was no table yet.

    Each entry has column_name, change_kind (new, removed or retyped), change_no, old_type and new_type.
    Also add `misfits`, the names of the batch's columns that are incompatible with that schema.
    """

    def build_changes(fields: str, kind: str, old_type: str, new_type: str) -> str:
        return f"""transform({fields}, (entry, place) -> struct(entry.name AS column_name, '{kind}' AS change_kind,
            place + 1 AS change_no, {old_type} AS old_type, {new_type} AS new_type))"""

    retyped_fields = "filter(earlier, stored -> offered[stored.name] NOT IN ('unknown', stored.type))"
    changes = f"""concat(
        {build_changes(_field_difference("fields", "earlier"), "new", "string(NULL)", _stored_type("entry"))},
        {build_changes(_field_difference("earlier", "fields"), "removed", "entry.type", "string(NULL)")},
        {build_changes(retyped_fields, "retyped", "entry.type", "offered[entry.name]")})"""
    comparison_df = with_computed(
        validated_df,
        earlier="filter(table_fields, stored -> stored.added IS NULL OR stored.added < arrival)",
        offered="map_from_arrays(fields.name, fields.type)",
    )
    drift_cols = named_columns(
        drift=f"IF(size(earlier) > 0, {changes}, NULL)",
        misfits=f"filter(fields, field -> {_is_incompatible_field('earlier')}).name",
    )
    return comparison_df.select(*validated_df.columns, *drift_cols)


def _merge_earliest_schemas(
    batch_schemas_df: DataFrame, schemas_df: DataFrame, fields_type: str
) -> DataFrame:
    """For each table, merge the next SHAPES_PER_PASS batch schemas that could still add columns."""
    current_fields = named_columns(
        table_fields=f"coalesce(table_fields, cast(array() AS {fields_type}))"
    )
    pending_df = (
        batch_schemas_df.join(broadcast_if_small(schemas_df), "full_name", "left")
        .select("full_name", "arrival", "shape", *current_fields)
        .filter(
            f"size({_field_difference('shape', 'table_fields')}) > 0 AND NOT {_has_schema_conflict('shape', 'table_fields')}"
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY full_name ORDER BY arrival) AS turn"
        )
        .filter(f"turn <= {SHAPES_PER_PASS}")
        .selectExpr("full_name", "table_fields", "struct(arrival, shape) AS candidate")
    )
    queues_df = (
        pending_df.unionByName(
            schemas_df.select("full_name", "table_fields"), allowMissingColumns=True
        )
        .groupBy("full_name", "table_fields")
        .agg(*named_columns(queue="sort_array(collect_list(candidate))"))
    )
    new_fields = f"""transform({_field_difference("batch.shape", "grown")},
        field -> struct(field.name AS name, {_stored_type("field")} AS type, batch.arrival AS added))"""
    merge_expr = f"(grown, batch) -> IF({_has_schema_conflict('batch.shape', 'grown')}, grown, grown || {new_fields})"
    return queues_df.select(
        "full_name",
        *named_columns(
            table_fields=f"aggregate(queue, table_fields, {merge_expr})",
            unfinished=f"size(queue) = {SHAPES_PER_PASS}",
        ),
    )


def _stored_type(field: str) -> str:
    return f"IF({field}.type = 'unknown', 'string', {field}.type)"


def _field_difference(fields: str, other_fields: str) -> str:
    return f"filter({fields}, field -> NOT array_contains({other_fields}.name, field.name))"


def _has_schema_conflict(fields: str, table: str) -> str:
    return f"exists({fields}, field -> {_is_incompatible_field(table)})"


def _is_incompatible_field(table: str) -> str:
    return f"""exists({table}, stored -> {fold_case_expression("stored.name")} = {fold_case_expression("field.name")}
        AND NOT (stored.name = field.name AND {is_compatible_type_expr("field.type", "stored.type")}))"""
