"""Table specifications: schema, constraints and partition layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trunc, when

OTHER_PERIOD = "other"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class ColumnCheck(NamedTuple):
    """The result of comparing a column's expected and actual types."""

    name: str
    expected_type: str | None
    found_type: str | None

    @property
    def status(self) -> str:
        if self.found_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        return "ok" if self.expected_type == self.found_type else "wrong_type"


@dataclass(frozen=True)
class BySeason:
    """Partition by eight-digit season. All other values share one period to limit the partition count."""

    column = "season"
    is_fine = False

    def label(self) -> Column:
        return when(
            col(self.column).rlike(r"\A[0-9]{8}\z"), col(self.column)
        ).otherwise(OTHER_PERIOD)


@dataclass(frozen=True)
class ByPeriod:
    """Partition by the ``day``, ``week``, ``month``, ``quarter`` or ``year`` of a time column."""

    column: str
    unit: str

    @property
    def is_fine(self) -> bool:
        """Whether the layout is fine-grained enough that one write may span dozens of partitions."""
        return self.unit in ("day", "week")

    def start(self) -> Column:
        """Return the start date of each row's period."""
        day = col(self.column).cast("date")
        return day if self.unit == "day" else trunc(day, self.unit)

    def label(self) -> Column:
        return coalesce(self.start().cast("string"), lit(OTHER_PERIOD))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Key columns and those in ``not_null`` are required in every row.

    Each partition is identified by a ``layout`` period and a hash bucket of the ``spread_by`` column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    layout: BySeason | ByPeriod | None = None
    spread_by: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    def period(self) -> Column:
        """Return the period partition value for each row."""
        return self.layout.label() if self.layout else lit("all")

    def lacks_required(self) -> Column:
        """Return a predicate that is true when any required column is null."""
        return expr(" OR ".join(f"{name} IS NULL" for name in self.required))

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the declared column defaults."""
        fill_exprs = {
            name: coalesce(name, lit(value)) for name, value in self.defaults.items()
        }
        return df.withColumns(fill_exprs)

    def compare(self, actual_schema: Mapping[str, str]) -> list[ColumnCheck]:
        """Compare every column in the declared or actual schema, listing declared columns first."""
        names = dict.fromkeys([*self.columns, *actual_schema])
        return [
            ColumnCheck(name, self.columns.get(name), actual_schema.get(name))
            for name in names
        ]

    def require(self, actual_schema: Mapping[str, str]) -> None:
        """Raise ``SchemaError`` for missing or mistyped columns. Extra columns are allowed because writes drop them."""
        mismatches = [
            check
            for check in self.compare(actual_schema)
            if check.status in ("missing", "wrong_type")
        ]
        if mismatches:
            details = "; ".join(
                f"{c.name} must be {c.expected_type}, found {c.found_type}"
                for c in mismatches
            )
            raise SchemaError(f"Rows do not fit table {self.name}: {details}")
