"""Column expressions over JSON object documents stored as text.

A document is *usable* when its text is exactly one JSON value, that value is
an object, and the object repeats no top-level key.  Only usable documents are read or
edited; every other document (SQL NULL, truncated or otherwise malformed text,
an array or scalar root, repeated keys) is passed through untouched.

Documents are parsed once into a variant; keys are read by variant path, and
an edit turns the object into ``map<string, variant>``, where each value keeps
its JSON type, nesting and JSON null, so an edited document re-serialises
every other key faithfully.  Everything here
is a built-in Spark expression, so it runs inside whole-stage code generation
and never leaves the JVM.

Four kinds of "nothing" are kept apart, because the relocation jobs treat
them differently: a NULL document, a missing key, a key holding JSON null and
a key holding the string ``"null"``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Status labels of a document, from the least to the most usable.
STATUS_NULL = "null"
STATUS_MALFORMED = "malformed"
STATUS_NOT_OBJECT = "not_object"
STATUS_DUPLICATE_KEY = "duplicate_key"
STATUS_OBJECT = "object"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_key(key: str) -> Column:
    return F.lit(key)


# Stands behind a document while it is parsed; no text is expected to hold it.
_END = "~end of the document 5d1f7c0e~"


def _wrapped(doc: Column | str) -> Column:
    # Nested objects may repeat a key (the last value counts); Spark refuses them by default.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), _col(doc), F.lit(f',"{_END}"]')))


def _lone_value(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string") == _END


def _repeats_key(doc: Column | str) -> Column:
    keys = F.json_object_keys(_col(doc))
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))


def parse_object(doc: Column | str) -> Column:
    """Parse document text into a variant holding the object; NULL unless usable.

    Spark's JSON readers stop at the end of the first value and ignore what
    follows, so ``{"a":1} junk`` would pass.  The text is therefore parsed as
    the first element of an array that ends with a marker: trailing text either
    breaks the array or keeps the marker from being second.  A repeated
    top-level key makes a document unusable.  Reads go through variant paths;
    only an edit converts the object to a map, and only on the rows it changes.
    """
    wrapped = _wrapped(doc)
    is_object = F.try_variant_get(wrapped, "$[0]", "struct<>").isNotNull()
    return F.when(_lone_value(wrapped) & is_object & ~_repeats_key(doc),
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_value(doc: Column | str) -> Column:
    """Parse document text into a variant of any root type; NULL if invalid."""
    wrapped = _wrapped(doc)
    return F.when(_lone_value(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def _path(key: str) -> str:
    if "'" in key:
        raise ValueError(f"key {key!r} contains a single quote")
    return f"$['{key}']"


def key_value(obj: Column, key: str) -> Column:
    """JSON ``->``: the key's value as a variant, JSON type kept; NULL if absent.

    A key holding JSON null gives a variant null, which is not SQL NULL.
    """
    return F.try_variant_get(obj, _path(key), "variant")


def has_key(obj: Column, key: str) -> Column:
    """JSON ``?``: the usable object has top-level ``key``, even holding JSON null.

    NULL for a NULL or unusable document, like the SQL operator it replaces.
    """
    return F.when(obj.isNotNull(), key_value(obj, key).isNotNull())


def has_key_strict(obj: Column, key: str) -> Column:
    """``has_key`` with NULL read as false, for filters and counts."""
    return F.coalesce(has_key(obj, key), F.lit(False))


def key_json(obj: Column, key: str) -> Column:
    """The key's value as JSON text: ``null`` for JSON null, strings quoted."""
    return F.to_json(key_value(obj, key))


def key_text(obj: Column, key: str) -> Column:
    """JSON ``->>``: strings unquoted, other values as JSON text.

    NULL when the document is unusable, the key is absent or it holds JSON
    null.  Numbers print in Spark's normal form (``1.50`` reads ``1.5``).
    """
    return F.try_variant_get(obj, _path(key), "string")


def _as_map(obj: Column) -> Column:
    return F.try_variant_get(obj, "$", "map<string,variant>")


def set_key(obj: Column, key: str, value: Column) -> Column:
    """``jsonb_set`` with create-if-missing: the object with ``key`` := ``value``.

    ``obj`` is the parsed target (``empty_object()`` stands for a NULL
    target) and ``value`` a variant, so strings stay strings, numbers
    numbers, objects objects and JSON null stays null.  Every other key
    keeps its value.  Returns JSON text.
    """
    kept = F.map_filter(_as_map(obj), lambda k, _v: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(_lit_key(key), value)))


def drop_key(obj: Column, key: str) -> Column:
    """JSON ``-``: the object without top-level ``key``; ``{}`` if none remain.

    Returns JSON text.
    """
    return F.to_json(F.map_filter(_as_map(obj), lambda k, _v: k != F.lit(key)))


def empty_object() -> Column:
    """The parsed form of ``{}``."""
    return F.parse_json(F.lit("{}"))


def object_or_empty(doc: Column | str, obj: Column) -> Column:
    """The parsed document, or ``{}`` when the document text is SQL NULL.

    The default applies to the raw text only: an unusable non-null document
    stays NULL, so it can never be replaced by a fresh object.
    """
    return F.when(_col(doc).isNull(), empty_object()).otherwise(obj)


def values_differ(a: Column, b: Column) -> Column:
    """IS DISTINCT FROM: two NULLs are equal, NULL differs from any value."""
    return ~a.eqNullSafe(b)


def status_from(doc: Column | str, value: Column) -> Column:
    """The status of document text whose ``parse_value`` is ``value``."""
    d = _col(doc)
    is_object = F.try_variant_get(value, "$", "struct<>").isNotNull()
    return (
        F.when(d.isNull(), F.lit(STATUS_NULL))
        .when(value.isNull(), F.lit(STATUS_MALFORMED))
        .when(~is_object, F.lit(STATUS_NOT_OBJECT))
        .when(_repeats_key(doc), F.lit(STATUS_DUPLICATE_KEY))
        .otherwise(F.lit(STATUS_OBJECT))
    )


def document_status(doc: Column | str) -> Column:
    """Classify document text as null, malformed, not_object, duplicate_key or object.

    Leading and trailing white space around a valid value is allowed.  Over
    many rows, prefer ``with_statuses``, which parses each document once.
    """
    return status_from(doc, parse_value(doc))


def with_statuses(df, columns: dict[str, str]):
    """``df`` plus a status column per document column (status name to column).

    The parsed values are computed in their own projection first: inside a
    ``CASE`` branch Spark would not share the parse between conditions.
    """
    values = {f"__value_{name}": parse_value(doc) for name, doc in columns.items()}
    parsed = df.withColumns(values)
    return parsed.withColumns({
        name: status_from(doc, F.col(f"__value_{name}")) for name, doc in columns.items()
    }).drop(*values)
