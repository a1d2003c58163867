"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ten",
    "ur",
    "sha",
    "ne",
    "vo",
    "pri",
    "do",
    "es",
    "tu",
    "ba",
    "rin",
)
LONG_TEXT = " ".join(f"w{i}" for i in range(120_000))

# Covers null, empty and whitespace-only text, non-Latin scripts, very long text, a duplicate row, two texts with
# the same id, and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\n"),
    (903, "Ünï çödé 日本語 😀\x00 a b <|endoftext|>"),
    (904, LONG_TEXT),
    (905, "one row twice"),
    (905, "one row twice"),
    (906, "first under this id"),
    (906, "another text altogether"),
    (None, "nobody owns this"),
    (None, None),
]

# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "id digest row key count size line place number kept new score verdict cues lang_pred position positions "
    "fingerprint root label spans length shard rank term features _range odd.name"
).split()


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any extra columns, in at most three partitions."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        "*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
