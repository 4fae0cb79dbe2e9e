"""Parse JSON arrays of records without dropping records that have an invalid field."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_END_MARKER = "lapwing: end of body"

# SQL templates that cast a `parse_untyped_record` field to its declared type. Spark's built-in casts
# also accept "NaN" or "12f" as a number, "y" as true, and a bare year or time of day as a timestamp.
_INTEGER_CAST_TEMPLATE = (
    "coalesce(try_cast({0} AS {1}), try_cast(regexp_replace({0}, '[.]0+$', '') AS {1}))"
)
_CAST_TEMPLATES = {
    "int": _INTEGER_CAST_TEMPLATE,
    "bigint": _INTEGER_CAST_TEMPLATE,
    "double": """IF({0} NOT RLIKE '[dDfFxX]' AND abs(try_cast({0} AS double)) < double('inf'),
        try_cast({0} AS double), NULL)""",
    "boolean": "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "IF(schema_of_variant({0}) LIKE '%<%', NULL, try_cast({0} AS string))",
    "timestamp": r"""try_cast(
        CASE WHEN {0} RLIKE r'^\d+-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)$' THEN {0}
             WHEN {0} RLIKE r'^\d+-\d\d-\d\d[T ][\d:.]+$' THEN {0} || 'Z' END
        AS timestamp)""",
}


def is_array(body: Column) -> Column:
    """Return true if the body is a single, well-formed JSON array."""
    return _parse_strict_array(body, "string").isNotNull()


def parse_array_elements(body: Column) -> Column:
    """Return the JSON text of each element, or null if the body is not a valid array.

    String elements become null: parsing strips their quotes, so a string containing JSON would be
    mistaken for a record.
    """

    def null_if_string(text: Column, variant: Column) -> Column:
        return when(~schema_of_variant(variant).eqNullSafe("STRING"), text)

    variants = coalesce(_parse_strict_array(body, "variant"), array())
    return zip_with(_parse_strict_array(body, "string"), variants, null_if_string)


def parse_untyped_record(element: Column, fields: Mapping[str, str]) -> Column:
    """Parse an element into a struct whose fields accept any JSON value; see `cast_field`."""
    return from_json(element, _build_untyped_schema(fields))


def parse_untyped_records(body: Column, fields: Mapping[str, str]) -> Column:
    """Parse each element as an untyped record, or return null if the body is not a valid array.

    An array of objects is parsed in one pass. Other bodies fall back to per-element parsing.
    """
    fallback_records = transform(
        parse_array_elements(body),
        lambda element: parse_untyped_record(element, fields),
    )
    return coalesce(
        _parse_strict_array(body, _build_untyped_schema(fields)), fallback_records
    )


def cast_field(name: str, data_type: str) -> Column:
    """Cast a `parse_untyped_record` field to its declared type, returning null if invalid."""
    return expr(_CAST_TEMPLATES[data_type].format(name, data_type))


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to null, boolean, string, object, array or number."""
    top_level_type = substring_index(variant_schema, "<", 1)
    return (
        when(top_level_type.isNull() | (top_level_type == "VOID"), "null")
        .when(top_level_type == "BOOLEAN", "boolean")
        .when(top_level_type == "STRING", "string")
        .when(top_level_type == "OBJECT", "object")
        .when(top_level_type == "ARRAY", "array")
        .otherwise("number")
    )


def _build_untyped_schema(fields: Mapping[str, str]) -> str:
    fields_ddl = ", ".join(
        f"`{name}` {'variant' if data_type == 'string' else 'string'}"
        for name, data_type in fields.items()
    )
    return f"struct<{fields_ddl}>"


def _parse_strict_array(body: Column, element_type: str) -> Column:
    """Parse the body as an array of `element_type`, returning null on failure.

    The parser stops after the first JSON value, so the body is wrapped in an envelope with an end
    marker to detect trailing text. The parser may also continue after an error within a field,
    reporting it only in the corrupt record column, `damage`.
    """

    def is_well_formed(parsed: Column) -> Column:
        return (
            parsed[_END_MARKER]
            & parsed["damage"].isNull()
            & (size(parsed["values"]) == 1)
        )

    envelope = concat(lit('{"values":['), body, lit(f'],"{_END_MARKER}":true}}'))
    schema = (
        f"values array<array<{element_type}>>, `{_END_MARKER}` boolean, damage string"
    )
    # Filter a one-element array to validate and extract the value without parsing it twice.
    valid_envelopes = F.filter(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), is_well_formed
    )
    return get(valid_envelopes, 0)["values"][0]
