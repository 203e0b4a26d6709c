"""Counts that describe the form of a text, in built-in expressions and without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_count, regexp_extract_all, split

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The counted kinds of characters.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}
# Windows are built by doubling, so their length is a power of two.
_DOUBLINGS = 3
WINDOW_WORDS = 2**_DOUBLINGS


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` by its counts.

    These are ``n_words``, ``word_chars`` (code points in words), the ``CHARACTER_KINDS``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in any occurrence of an eight-word window that occurs twice or more).
    """
    others = texts.drop("text").columns
    parts = texts.select(
        *others,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        *(
            regexp_count("text", lit(pattern)).cast("long").alias(name)
            for name, pattern in CHARACTER_CLASSES.items()
        ),
    )
    counts = parts.selectExpr(
        *others,
        "bigint(size(words)) as n_words",
        "bigint(length(concat_ws('', words))) as word_chars",
        *CHARACTER_CLASSES,
        "bigint(size(lines)) as n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) as n_dup_lines",
        "transform(words, word -> xxhash64(word)) as windows",
    )
    return _with_repeated_words(counts)


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace ``windows``, the hashes of a text's single words, by ``n_repeat_words``."""
    for width in (2**doubling for doubling in range(_DOUBLINGS)):
        rows = rows.withColumn(
            "windows", expr(_zip_with_offset_sql("windows", width, "xxhash64(a, b)"))
        )
    # Most texts repeat nothing, and are spared the sort.
    by_hash = """if(size(array_distinct(windows)) = size(windows), array(),
                    sort_array(transform(windows, (hash, start) -> struct(hash, start))))"""
    twins = _zip_with_offset_sql(
        "windows", 1, "if(a.hash = b.hash, array(a.start, b.start), array())"
    )
    steps = _zip_with_offset_sql("windows", 1, f"least(b - a, {WINDOW_WORDS})")
    last = f"if(size(windows) > 0, {WINDOW_WORDS}L, 0L)"
    return (
        rows.withColumn("windows", expr(by_hash))
        .withColumn("windows", expr(f"sort_array(flatten({twins}))"))
        .withColumn(
            "n_repeat_words", expr(f"aggregate({steps}, {last}, (n, step) -> n + step)")
        )
        .drop("windows")
    )


def _zip_with_offset_sql(array: str, distance: int, result: str) -> str:
    """SQL for the ``result`` of each element ``a`` and the element ``b`` that far ahead of it."""
    length = f"greatest(size({array}) - {distance}, 0)"
    here = f"slice({array}, 1, {length})"
    ahead = f"slice({array}, {distance + 1}, {length})"
    return f"zip_with({here}, {ahead}, (a, b) -> {result})"
