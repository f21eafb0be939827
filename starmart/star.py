"""Star schema definitions: geographic levels, time periods and the eight dimension and fact tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NAME_LENGTH = 255


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in code points."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None


def name_field(name: str) -> Field:
    """Return a required string field with the warehouse's length limit."""
    return Field(name, StringType(), required=True, max_length=NAME_LENGTH)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``key`` lists the primary key columns, if any."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def without_length_limits(self) -> TableSpec:
        return replace(
            self, fields=tuple(replace(field, max_length=None) for field in self.fields)
        )


@dataclass(frozen=True)
class Level:
    """A level of the geographic hierarchy, with the feed columns that hold its code and name."""

    name: str
    code: str
    label: str
    parent: Level | None = None

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @property
    def feed_columns(self) -> tuple[str, ...]:
        """The source feed columns, in the same order as the dimension columns they map to."""
        return (
            (self.code, self.parent.code, self.label)
            if self.parent
            else (self.code, self.label)
        )

    @property
    def table(self) -> TableSpec:
        """The level's dimension table."""
        parent_fields = (
            [Field(self.parent.id_column, LongType())] if self.parent else []
        )
        fields = (
            Field(self.id_column, LongType(), required=True),
            *parent_fields,
            name_field(self.name_column),
        )
        return TableSpec(f"{self.name}_table", fields, key=(self.id_column,))


@dataclass(frozen=True)
class Period:
    """A time grain.

    A period is stored as its start date or, if ``label_length`` is set, as that many leading characters
    of the ISO date string. ``made_of`` lists the finer units that never cross a period boundary.
    """

    adjective: str
    unit: str
    column: str
    label_length: int | None = None
    made_of: tuple[str, ...] = ()

    @property
    def data_type(self) -> DataType:
        return StringType() if self.label_length else DateType()

    def start(self, date: Column) -> Column:
        """Truncate ``date`` to the first day of its period."""
        return date if self.unit == "day" else F.trunc(date, self.unit)

    def label(self, start: Column) -> Column:
        """Return the label for the period that begins on ``start``."""
        return (
            F.substring(start.cast("string"), 1, self.label_length)
            if self.label_length
            else start
        )


@dataclass(frozen=True)
class Fact:
    """A fact table of totals by location at one level, case status and period."""

    level: Level
    period: Period

    @property
    def name(self) -> str:
        return f"{self.period.adjective}_{self.level.name}"

    @property
    def grain(self) -> list[str]:
        """The natural key columns, in the sort order used to assign surrogate keys."""
        return [self.level.id_column, "case_id", self.period.column]

    @property
    def table(self) -> TableSpec:
        fields = (
            Field("id", LongType(), required=True),
            Field(self.level.id_column, LongType()),
            Field("case_id", IntegerType()),
            Field(self.period.column, self.period.data_type),
            Field("total", LongType()),
        )
        return TableSpec(self.name, fields, key=("id",))


PROVINCE = Level("province", code="kode_prov", label="nama_prov")
DISTRICT = Level("district", code="kode_kab", label="nama_kab", parent=PROVINCE)
LEVELS = (PROVINCE, DISTRICT)

DAY = Period("daily", "day", "date")
WEEK = Period("weekly", "week", "week_start", made_of=("day",))
MONTH = Period("monthly", "month", "month", label_length=7, made_of=("day",))
YEAR = Period("yearly", "year", "year", label_length=4, made_of=("day", "month"))

DAILY_PROVINCE = Fact(PROVINCE, DAY)
MONTHLY_PROVINCE = Fact(PROVINCE, MONTH)
YEARLY_PROVINCE = Fact(PROVINCE, YEAR)
MONTHLY_DISTRICT = Fact(DISTRICT, MONTH)
YEARLY_DISTRICT = Fact(DISTRICT, YEAR)
PROVINCE_FACTS = (DAILY_PROVINCE, MONTHLY_PROVINCE, YEARLY_PROVINCE)
DISTRICT_FACTS = (MONTHLY_DISTRICT, YEARLY_DISTRICT)
FACTS = PROVINCE_FACTS + DISTRICT_FACTS

CASE_TABLE = TableSpec(
    "case_table",
    (
        Field("id", IntegerType(), required=True),
        name_field("status_name"),
        name_field("status_detail"),
    ),
    key=("id",),
)
DIMENSION_TABLES = (CASE_TABLE, PROVINCE.table, DISTRICT.table)
STAR_TABLES = DIMENSION_TABLES + tuple(fact.table for fact in FACTS)
