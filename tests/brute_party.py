"""A row-at-a-time Python statement of the relocation rules, used only by tests.

Documents are parsed with the standard ``json`` module, rejecting repeated
top-level keys, NaN-like constants and trailing text, then edited as dictionaries.
"""

from __future__ import annotations

import json

KEY = "party_name"
_MISSING = object()


class _Pairs(dict):
    """An object that remembers whether it repeats a key; the last value counts."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.repeats = len(self) < len(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(doc):
    """The document as a dict when usable, else None."""
    if doc is None:
        return None
    try:
        v = json.loads(doc, object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) and not v.repeats else None


def text(obj, key=KEY):
    """The key's value as text: strings unquoted, other values as parsed JSON."""
    if obj is None or key not in obj or obj[key] is None:
        return None
    v = obj[key]
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def has(obj, key=KEY):
    return obj is not None and key in obj


def _txt_eq(a, b):
    return a is not None and b is not None and a == b


def needs_fill(d, p, p_raw, key=KEY):
    return has(d, key) and (p_raw is None or (p is not None and text(p, key) is None))


def needs_sync(d, p, p_raw, key=KEY):
    if not has(d, key) or not (p_raw is None or p is not None):
        return False
    t, s = text(p, key), text(d, key)
    return t is None or not (s is not None and _txt_eq(s, t))


def in_sync(d, p, key=KEY):
    return _txt_eq(text(d, key), text(p, key))


def _set(p, d, key):
    out = dict(p or {})
    out[key] = d[key]
    return json.dumps(out)


def _drop(obj, key):
    return json.dumps({k: v for k, v in obj.items() if k != key})


def apply(rows, job, key=KEY):
    """Apply ``job`` (fill, sync, undo, cleanup, cleanup_if_copied) to row dicts."""
    out = []
    for r in rows:
        r = dict(r)
        d_raw, p_raw = r["case_party_details"], r["case_party_fc_profile"]
        d, p = parse(d_raw), parse(p_raw)
        if job == "fill" and needs_fill(d, p, p_raw, key):
            r["case_party_fc_profile"] = _set(p, d, key)
        elif job == "sync" and needs_sync(d, p, p_raw, key):
            r["case_party_fc_profile"] = _set(p, d, key)
        elif job == "undo" and in_sync(d, p, key):
            r["case_party_fc_profile"] = _drop(p, key)
        elif job == "cleanup" and has(d, key):
            r["case_party_details"] = _drop(d, key)
        elif job == "cleanup_if_copied" and in_sync(d, p, key):
            r["case_party_details"] = _drop(d, key)
        out.append(r)
    return out


def same_document(a, b):
    """Equal text, or both parse to equal JSON values (numbers by value)."""
    if a == b:
        return True
    if a is None or b is None:
        return False
    try:
        return json.loads(a) == json.loads(b)
    except ValueError:
        return False
