"""Predicate trees as Spark Columns.

A tree is nested dicts: ``{"and": [...]}``, ``{"or": [...]}``,
``{"not": {...}}`` and leaves ``{"field": f, "op": op, "value": v}``.  The
same trees can be built in Python with :func:`field`, :func:`all_of`,
:func:`any_of` and :func:`negate`.

Evaluation follows SQL three-valued logic; a filter keeps only rows where the
whole tree is true.  ``contains`` is a literal, case-sensitive substring test
on the field's text form (``%``, ``_`` and quotes are ordinary characters).
An empty AND is true and an empty OR is false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentinel.schema import TXN_COLUMNS

COMPARATORS = (">", "<", ">=", "<=", "==", "!=", "contains")


class PredicateError(ValueError):
    """A predicate tree that cannot be evaluated (unknown comparator, bad shape)."""


def _literal(field_name: str, value) -> Column:
    if field_name == "timestamp" and isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value)


def _text_value(value) -> str:
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return str(value)


def field(name: str, op: str, value) -> Column:
    """One comparison of a transaction column with a constant."""
    if op not in COMPARATORS:
        raise PredicateError(f"unknown comparator {op!r}")
    col = F.col(name)
    if op == "contains":
        return col.cast("string").contains(F.lit(_text_value(value)))
    lit = _literal(name, value)
    if op == ">":
        return col > lit
    if op == "<":
        return col < lit
    if op == ">=":
        return col >= lit
    if op == "<=":
        return col <= lit
    if op == "==":
        return col == lit
    return col != lit


def all_of(*conditions: Column) -> Column:
    """N-ary AND; no conditions means true."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def any_of(*conditions: Column) -> Column:
    """N-ary OR; no conditions means false."""
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def negate(condition: Column) -> Column:
    return ~condition


def from_spec(spec, fields=TXN_COLUMNS) -> Column:
    """Compile a JSON-style predicate tree; raises :class:`PredicateError` on bad input."""
    if not isinstance(spec, dict):
        raise PredicateError("a predicate node must be an object")
    keys = set(spec)
    if keys == {"and"} or keys == {"or"}:
        children = spec.get("and", spec.get("or"))
        if not isinstance(children, list):
            raise PredicateError("'and'/'or' takes a list")
        compiled = [from_spec(c, fields) for c in children]
        return all_of(*compiled) if "and" in keys else any_of(*compiled)
    if keys == {"not"}:
        return negate(from_spec(spec["not"], fields))
    if keys == {"field", "op", "value"}:
        name, op, value = spec["field"], spec["op"], spec["value"]
        if name not in fields:
            raise PredicateError(f"unknown field {name!r}")
        if op not in COMPARATORS:
            raise PredicateError(f"unknown comparator {op!r}")
        if value is None or isinstance(value, (dict, list)):
            raise PredicateError("a leaf value must be a number, text or boolean")
        return field(name, op, value)
    raise PredicateError(f"unrecognised predicate node with keys {sorted(keys)}")


def matches(condition: Column) -> Column:
    """True only where the condition is true (unknown counts as no match)."""
    return F.coalesce(condition, F.lit(False))
