"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = {
    "north": "ska vik borg ny fjell strand holm ek".split(),
    "south": "lu ma ción ri ta ño bel o".split(),
    "east": "ми ра сто ж ни ко ва ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  ONE\tone",
    "12 34 -- 56",
    "naïve 東京 🙂 é a b \x00 zero",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id size score label bucket start length offset ids count n key row cohort x0 draw weight kept
    n_words words lines spans removed_lines component_id in_target _salt _tasks
""".split()


def words(rng: random.Random, n: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random text with ten words per sentence and two sentences per line."""
    tokens = words(rng, n_words, language)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(result) + 1)
        result[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return result


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Build a three-partition (doc_id, text, ...) DataFrame with columns to test name conflicts."""
    schema = f"doc_id long, text string{schema_suffix}"
    df = make_df(spark, rows, schema) if rows else spark.createDataFrame([], schema)
    conflicting_columns = (f"'extra' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    return df.repartition(3, "doc_id").selectExpr("*", *conflicting_columns)


def numbered(
    texts: Sequence[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair texts with shuffled IDs, some negative or over 32 bits, and duplicate the last two."""
    ids = [(n - 5) * (2**33 if n % 2 else 3) + n % 2 for n in range(len(texts))]
    random.Random(seed).shuffle(ids)
    rows = list(zip(ids, texts))
    return rows + rows[-2:]
