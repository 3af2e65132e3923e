"""Validate JSON strings against a schema in a single ``from_json`` pass.

``from_json`` alone is too permissive for data quality checks: it ignores trailing text after the first
value, coerces any value into a string field and allows nulls in required fields. The checks are
generated as SQL strings because building them with the Column API takes thousands of JVM calls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    lit,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

NOT_JSON = "not_json"
BAD_SHAPE = "bad_shape"

# The key is random so that an input document cannot forge the end of the envelope.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_PARSER_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unreadable'"
# Maps Spark's non-numeric variant types to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def object_schema(
    required: dict[str, DataType], optional: dict[str, DataType] | None = None
) -> StructType:
    """Build the schema of a JSON object. Optional fields may be missing or null; undeclared fields are ignored."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in required.items()
        ]
        + [StructField(name, data_type) for name, data_type in (optional or {}).items()]
    )


def to_nullable_ddl(schema: DataType, string_type: str = "string") -> str:
    """Convert a schema to DDL with all fields nullable, substituting ``string_type`` for strings."""
    if isinstance(schema, StructType):
        return (
            "struct<"
            + ", ".join(
                f"`{field.name}`: {to_nullable_ddl(field.dataType, string_type)}"
                for field in schema
            )
            + ">"
        )
    if isinstance(schema, ArrayType):
        return f"array<{to_nullable_ddl(schema.elementType, string_type)}>"
    return string_type if isinstance(schema, StringType) else schema.simpleString()


def _parse_in_envelope(json_expr: str, value_type: str) -> str:
    """Build SQL that parses JSON inside an envelope so that trailing text after the first value is detectable."""
    prefix = '{"' + _SENTINEL_FIELD + '":{"items":['
    suffix = '],"' + _SENTINEL_FIELD + '":[]}}'
    schema = f"{_SENTINEL_FIELD} map<string, array<{value_type}>>, unreadable string"
    return f"from_json(concat('{prefix}', {json_expr}, '{suffix}'), '{schema}', map({_PARSER_OPTIONS}))"


def _is_envelope_intact(envelope: str) -> str:
    body = f"{envelope}.{_SENTINEL_FIELD}"
    has_sentinel = f"size({body}) = 2 AND {body}['{_SENTINEL_FIELD}'] IS NOT NULL"
    return f"{envelope}.unreadable IS NULL AND {has_sentinel} AND size({body}['items']) = 1"


def _unwrap_envelope(envelope: str) -> str:
    return f"get({envelope}.{_SENTINEL_FIELD}['items'], 0)"


def _conforms_to_schema(value: str, schema: DataType, nullable: bool = False) -> str:
    """Build a SQL predicate for the checks the parser skips: required values exist and strings are JSON strings."""
    if isinstance(schema, StructType):
        predicate = " AND ".join(
            _conforms_to_schema(
                f"{value}.`{field.name}`", field.dataType, field.nullable
            )
            for field in schema
        )
    elif isinstance(schema, ArrayType):
        predicate = f"forall({value}, element -> {_conforms_to_schema('element', schema.elementType)})"
    elif isinstance(schema, StringType):
        allowed_types = "'STRING', 'VOID'" if nullable else "'STRING'"
        predicate = f"schema_of_variant({value}) IN ({allowed_types})"
    else:
        predicate = "true"
    return (
        f"({value} IS NULL OR {predicate})"
        if nullable
        else f"({value} IS NOT NULL AND {predicate})"
    )


def parse_variant(json_col: str) -> Column:
    """Parse ``json_col`` as a variant; return null unless it holds exactly one complete JSON value of any type."""
    valid_envelopes = f"filter(array({_parse_in_envelope(json_col, 'variant')}), parsed -> {_is_envelope_intact('parsed')})"
    return expr(_unwrap_envelope(f"get({valid_envelopes}, 0)"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return when(value.isNull(), "null").otherwise(
        coalesce(type_map[variant_type], lit("number"))
    )


def parse_with_schema(df: DataFrame, json_expr: str, schema: DataType) -> DataFrame:
    """Parse the SQL expression ``json_expr`` into a ``document`` column. Invalid rows get null and a ``reason``."""
    # Read string fields as variants to preserve their original JSON type.
    envelope = _parse_in_envelope(json_expr, to_nullable_ddl(schema, "variant"))
    value = _unwrap_envelope("_envelope")
    is_valid = (
        f"{_is_envelope_intact('_envelope')} AND {_conforms_to_schema(value, schema)}"
    )
    document = (
        f"CASE WHEN {is_valid} THEN CAST({value} AS {to_nullable_ddl(schema)}) END"
    )
    is_json = f"exists(array({_parse_in_envelope(json_expr, 'string')}), parsed -> {_is_envelope_intact('parsed')})"
    # Exploding a single-element array stops the optimizer from duplicating the work in each filter and projection.
    return (
        df.withColumn("_envelope", expr(f"explode_outer(array({envelope}))"))
        .withColumn("document", expr(f"explode_outer(array({document}))"))
        .withColumn(
            "reason",
            expr(
                f"CASE WHEN document IS NULL THEN if({is_json}, '{BAD_SHAPE}', '{NOT_JSON}') END"
            ),
        )
        .drop("_envelope")
    )
