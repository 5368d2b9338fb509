"""JSON payload expressions.

Payloads arrive as text.  Early loads stored every record encoded twice: a JSON
string whose text is the record.  Staging therefore parses the text once into
a ``VARIANT`` and, when the root of that variant is a string, parses the string
again.  All field reads then work on the variant, so each payload is parsed at
most twice per row no matter how many fields are read.

A *field* is the JSON scalar at a path, as text: strings come back unquoted,
numbers and booleans as their JSON text.  Objects, arrays, JSON null and
missing paths give NULL, and an empty string is a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type names reported by the profiling and validation jobs.
JSON_TYPES = ("object", "array", "string", "number", "boolean", "null")


def first_char(text: Column) -> Column:
    """First non-white-space character of a JSON text ('' when blank or NULL)."""
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def type_from_first_char(ch: Column) -> Column:
    """JSON type of a *valid* JSON text, decided by its first character."""
    return (
        F.when(ch == "{", F.lit("object"))
        .when(ch == "[", F.lit("array"))
        .when(ch == '"', F.lit("string"))
        .when(ch.isin("t", "f"), F.lit("boolean"))
        .when(ch == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def text_root_type(text: Column) -> Column:
    """JSON type of the root of ``text``: one of JSON_TYPES, or 'invalid'."""
    return F.when(F.try_parse_json(text).isNull(), F.lit("invalid")).otherwise(
        type_from_first_char(first_char(text))
    )


def variant_type(v: Column) -> Column:
    """JSON type of a variant value (NULL for a missing value)."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def unwrapped_text(raw: Column) -> Column:
    """The payload text after removing one level of string encoding.

    A stored value whose root is a JSON string is replaced by the string's
    content; anything else is returned as stored.
    """
    return F.when(
        first_char(raw) == '"', F.try_variant_get(F.try_parse_json(raw), "$", "string")
    ).otherwise(raw)


def parse_payload(raw: Column) -> Column:
    """Parse stored payload text into a variant, unwrapping a string root once.

    Invalid JSON, at either level, gives NULL.
    """
    return F.try_parse_json(unwrapped_text(raw))


def json_scalar(v: Column, path: str) -> Column:
    """The scalar at ``path`` of variant ``v`` as text, else NULL.

    Objects, arrays, JSON null and missing paths give NULL; strings are
    returned without quotes; numbers and booleans as JSON text.
    """
    leaf = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(leaf)
    return F.when(
        ~(kind.startswith("OBJECT") | kind.startswith("ARRAY")),
        F.try_variant_get(leaf, "$", "string"),
    )


def json_present(v: Column, path: str) -> Column:
    """True when ``path`` exists in ``v`` and is not JSON null."""
    leaf = F.try_variant_get(v, path, "variant")
    return leaf.isNotNull() & ~F.is_variant_null(leaf)


def json_path_kind(v: Column, path: str) -> Column:
    """'scalar', 'nested' or 'absent' for the value at ``path`` of ``v``."""
    leaf = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(leaf)
    return (
        F.when(leaf.isNull() | (kind == "VOID"), F.lit("absent"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit("nested"))
        .otherwise(F.lit("scalar"))
    )


def object_keys(v: Column, path: str = "$") -> Column:
    """Distinct keys of the object at ``path`` (NULL when it is not an object)."""
    leaf = F.try_variant_get(v, path, "variant")
    return F.when(
        F.schema_of_variant(leaf).startswith("OBJECT"),
        F.map_keys(F.try_variant_get(leaf, "$", "map<string,variant>")),
    )


def with_null(v: Column, *path: str) -> Column:
    """Variant ``v`` with JSON null at the path of keys; unchanged where there is no such key."""
    key, *rest = path
    inner = (lambda value: with_null(value, *rest)) if rest else (lambda value: F.parse_json(F.lit("null")))
    fields = F.transform_values(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, value: F.when(k == key, inner(value)).otherwise(value))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.to_variant_object(fields)).otherwise(v)
