"""Typed filter conditions for cohorts.

A :class:`Condition` is one comparison of a column with typed literal values.
It follows SQL three-valued logic: a NULL field satisfies only ``IS NULL``, never
``<>`` or a range test.  Values become literals, never text pasted into SQL.
An :class:`EventSpec` selects funnel-step events: a list of exact event names,
optionally AND one field condition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATORS = ("=", "<>", "IN", "IS", "IS NOT", "IS NULL", "IS NOT NULL", ">", "<", ">=", "<=", "BETWEEN")
_ALIASES = {"==": "=", "!=": "<>", "NOT NULL": "IS NOT NULL"}


@dataclass(frozen=True)
class Condition:
    """``field <op> value``; ``value`` is a list for IN and a pair for BETWEEN.

    ``IS`` and ``IS NOT`` with a value, as in ``IS TRUE``, treat NULL as a value unlike any other.
    """

    field: str
    op: str
    value: Any = None

    @property
    def operator(self) -> str:
        op = " ".join(str(self.op).upper().split())
        op = _ALIASES.get(op, op)
        return f"{op} NULL" if op in ("IS", "IS NOT") and self.value is None else op

    def validate(self, columns: Sequence[str] | None = None) -> "Condition":
        op = self.operator
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {self.op!r}; expected one of {OPERATORS}")
        if columns is not None and self.field not in columns:
            raise ValueError(f"unknown field {self.field!r}")
        if op in ("IS NULL", "IS NOT NULL") and self.value is not None:
            raise ValueError(f"{op} takes no value")
        if op == "IN" and (isinstance(self.value, (str, bytes)) or not isinstance(self.value, Sequence) or not self.value):
            raise ValueError("IN needs a non-empty list of values")
        if op == "BETWEEN" and (not isinstance(self.value, Sequence) or len(self.value) != 2):
            raise ValueError("BETWEEN needs a (low, high) pair")
        if op in ("=", "<>", ">", "<", ">=", "<=") and (self.value is None or isinstance(self.value, (list, tuple))):
            raise ValueError(f"{op} needs one non-NULL value")
        return self

    def column(self, columns: Sequence[str] | None = None) -> Column:
        self.validate(columns)
        c, op, v = F.col(self.field), self.operator, self.value
        if op == "IS NULL":
            return c.isNull()
        if op == "IS NOT NULL":
            return c.isNotNull()
        if op in ("IS", "IS NOT"):
            same = c.eqNullSafe(F.lit(v))
            return same if op == "IS" else ~same
        if op == "IN":
            return c.isin(*[F.lit(x) for x in v])
        if op == "BETWEEN":
            return c.between(F.lit(v[0]), F.lit(v[1]))
        lit = F.lit(v)
        return {"=": c == lit, "<>": c != lit, ">": c > lit, "<": c < lit, ">=": c >= lit, "<=": c <= lit}[op]

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep rows where the comparison is true (NULL results drop the row)."""
        return df.where(self.column(df.columns))


def attribute_predicate(field: str, op: str, value: Any = None) -> Column:
    """One comparison as a Column; see :class:`Condition`."""
    return Condition(field, op, value).column()


def as_condition(spec) -> Condition | None:
    if spec is None or isinstance(spec, Condition):
        return spec
    return Condition(*spec)


@dataclass(frozen=True)
class EventSpec:
    """Events whose name is exactly one of ``names``, AND ``where`` if given."""

    names: tuple[str, ...]
    where: Condition | None = None

    def __post_init__(self):
        if not self.names:
            raise ValueError("an event step needs at least one event name")

    @classmethod
    def of(cls, spec) -> "EventSpec | None":
        if spec is None or isinstance(spec, EventSpec):
            return spec
        if isinstance(spec, str):
            return cls((spec,))
        if isinstance(spec, dict):
            return cls(tuple(spec["names"]), as_condition(spec.get("where")))
        return cls(tuple(spec))

    def column(self, columns: Sequence[str] | None = None) -> Column:
        c = F.col("event_name").isin(*self.names)
        if self.where is not None:
            c = c & self.where.column(columns)
        return c


def event_predicate(names: Sequence[str] | None, where: Condition | None = None) -> Column:
    """Event-name list AND an optional field condition; no list means TRUE.

    A field condition without event names is rejected rather than ignored.
    """
    if not names:
        if where is not None:
            raise ValueError("a field condition needs event names")
        return F.lit(True)
    return EventSpec(tuple(names), where).column()
