"""Column expressions for trimming and splitting strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One RFC 4180 field. Possessive quantifiers keep long fields from overflowing the regex stack.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def trim(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` removes plain spaces only."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking is far cheaper than btrim.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def split_on(text: Column | str, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty strings."""
    return split(text, re.escape(separator))


def split_and_trim(text: Column | str, separator: str) -> Column:
    """Split a delimited string and trim each value, keeping empty values and duplicates."""
    return transform(split_on(text, separator), trim)


def split_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes. Return null for malformed quoting."""
    is_well_formed = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    return when(~line.contains('"'), split_on(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a well-formed RFC 4180 field and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def join_with_tabs(*values: Column | str) -> Column:
    """Join values with tabs. A null becomes an empty field instead of shifting the others."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    return concat_ws(
        "\t", *(coalesce(column.cast("string"), lit("")) for column in columns)
    )
