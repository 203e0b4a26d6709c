"""Positional layouts of the four CSV inputs, and parsing of raw lines into typed records.

Spark's CSV reader stops checking field counts once columns are pruned, tolerates stray quotes and
turns empty fields into nulls, so the files are read as text and split with column expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    raise_error,
    struct,
    when,
)

from cellreel.functions.dates import parse_epoch_seconds
from cellreel.functions.numbers import parse_decimal, parse_integer
from cellreel.functions.text import split_csv_fields, split_on, trim, unquote
from cellreel.sources.tables import EXPERIMENT_NOTE_COLUMNS, MARKERS

BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# With more fields than this, a generated method grows too large for the JVM to compile.
_FIELDS_PER_METHOD = 6


@dataclass(frozen=True)
class Field:
    """A positional CSV field. A line is invalid if a required field fails to parse."""

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False
    trimmed: bool = True


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV record, and whether RFC 4180 quoting is enabled."""

    fields: tuple[Field, ...]
    quoted: bool

    @property
    def required(self) -> list[str]:
        """The names of the fields that must parse successfully."""
        return [field.name for field in self.fields if field.required]

    def with_quoting(self, quoted: bool) -> "Layout":
        """Return a copy of this layout with quoting enabled or disabled.

        Without quoting, every comma is a delimiter and quotes are literal characters.
        """
        return replace(self, quoted=quoted)


MOVIE_CSV = Layout(
    (Field("movie_id"), Field("title", trimmed=False), Field("genres", trimmed=False)),
    quoted=True,
)
RATING_CSV = Layout(
    (
        Field("user_id"),
        Field("movie_id"),
        Field("rating", parse_decimal, required=True),
        Field("ts", parse_epoch_seconds),
    ),
    quoted=False,
)
EXPERIMENT_CSV = Layout(
    (
        Field("sample_id"),
        *(Field(name, trimmed=False) for name in EXPERIMENT_NOTE_COLUMNS),
        Field("researchers", trimmed=False),
    ),
    quoted=True,
)
MEASUREMENT_CSV = Layout(
    (
        Field("sample_id"),
        Field("fsc_a", parse_integer, required=True),
        Field("ssc_a", parse_integer, required=True),
        *(Field(marker, parse_decimal) for marker in MARKERS),
    ),
    quoted=False,
)


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse lines into typed ``columns`` (all fields by default) and add a ``problem`` column.

    ``problem`` is null for a valid line, otherwise ``blank``, ``bad_shape`` or ``bad_number``. Only
    the selected columns are validated. With ``strict``, an invalid line fails the job.
    """
    fields_by_name = {field.name: field for field in layout.fields}
    selected = (
        layout.fields if columns is None else [fields_by_name[name] for name in columns]
    )
    tokens = split_csv_fields(trim("line")) if layout.quoted else split_on("line", ",")

    parsed = lines.withColumn("pieces", tokens)
    pending = []
    for field_batch in batched(selected, _FIELDS_PER_METHOD):
        parsed = _with_fields(
            _with_pushdown_barrier(parsed, pending), layout, field_batch
        )
        pending = [field.name for field in field_batch]

    shape_error = when(trim("line") == "", BLANK).otherwise(BAD_SHAPE)
    error = when(~array_size("pieces").eqNullSafe(len(layout.fields)), shape_error)
    for field in selected:
        if field.required:
            error = error.when(isnull(field.name), BAD_NUMBER)
    if strict:
        message = format_string(
            "malformed line (%s) in %s: %s", error, "file_name", "line"
        )
        error = when(error.isNotNull(), raise_error(message)).cast("string")
    return _with_pushdown_barrier(
        parsed.withColumn("problem", error), [*pending, "problem"]
    ).drop("pieces")


def read_records(
    lines: DataFrame,
    layout: Layout,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return typed records. Invalid lines are dropped or, with ``strict``, fail the job."""
    parsed = parse_lines(lines, layout, columns, strict)
    return parsed.where(isnull("problem")).drop("line", "problem", "split_start")


def get_rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that fail validation, with the error code in a ``reason`` column."""
    parsed = parse_lines(lines, layout, layout.required)
    return parsed.where(isnotnull("problem")).selectExpr(
        *lines.columns, "problem as reason"
    )


def _with_fields(df: DataFrame, layout: Layout, fields: Sequence[Field]) -> DataFrame:
    string_columns = {}
    for field in fields:
        token = get("pieces", layout.fields.index(field))
        text = unquote(token) if layout.quoted else token
        string_columns[field.name] = trim(text) if field.trimmed else text
    typed_columns = {
        field.name: field.parse(col(field.name)) for field in fields if field.parse
    }
    return df.withColumns(string_columns).withColumns(typed_columns)


def _with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass columns through a single-row generator so that each is evaluated exactly once.

    This blocks predicate pushdown, which would re-parse the line for each filter condition.
    """
    if not columns:
        return df
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))
