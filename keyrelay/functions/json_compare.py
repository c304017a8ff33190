"""Comparing JSON documents and names by value, where Spark has no built-in for it.

Both functions take Arrow batches and are called on the rows that need them only:
callers pass NULL for the rest.
"""

from __future__ import annotations

import json
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

SAME, SAME_BUT_KEY, OTHER = 0, 1, 2


def _distinct_keys(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _number(text: str) -> tuple[str, Decimal]:
    return "number", Decimal(text)


def _no_constant(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def parse_strictly(text: str | None) -> dict[str, object] | None:
    """A JSON object without repeated keys at any level; None for every other text.

    Numbers become tagged decimals, so that they compare by value and differ
    from booleans.
    """
    try:
        found = json.loads(text or "", object_pairs_hook=_distinct_keys, parse_int=_number,
                           parse_float=_number, parse_constant=_no_constant)
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def document_change(before: str | None, after: str | None, key: str, null_is_empty: bool) -> int:
    """How two versions of a document differ: ``SAME``, ``SAME_BUT_KEY`` or ``OTHER``.

    Usable documents compare as parsed JSON, all others as text.
    ``SAME_BUT_KEY`` means equal once top-level ``key`` is dropped from usable
    documents; a NULL then counts as ``{}`` if ``null_is_empty``.
    """
    if before == after:
        return SAME
    old, new = parse_strictly(before), parse_strictly(after)
    if old is not None and old == new:
        return SAME
    if null_is_empty:
        old, new = {} if before is None else old, {} if after is None else new
    if old is None or new is None:
        return OTHER
    rest = [{k: v for k, v in doc.items() if k != key} for doc in (old, new)]
    return SAME_BUT_KEY if rest[0] == rest[1] else OTHER


def document_changes(key: str, null_is_empty: bool):
    """Column form of :func:`document_change`, for two document columns."""
    @F.pandas_udf(IntegerType())
    def changes(before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([document_change(b, a, key, null_is_empty)
                          for b, a in zip(before, after, strict=True)], dtype="int32")
    return changes


def caseless(text: str) -> str:
    """Text without outer spaces, in the form of Unicode's canonical caseless matching."""
    folded = unicodedata.normalize("NFD", text.strip(" ")).casefold()
    return unicodedata.normalize("NFD", folded)


@F.pandas_udf(BooleanType())
def same_but_case(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether texts are equal but for case, outer spaces and canonical form; false for NULL."""
    return pd.Series([a is not None and b is not None and caseless(a) == caseless(b)
                      for a, b in zip(left, right, strict=True)], dtype="bool")
