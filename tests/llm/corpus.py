"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SYLLABLES = {
    "aa": "ka ki ku mo na ri so ta".split(),
    "bb": "sch ung ber ein lich ver ß ö".split(),
    "cc": "eau que oi ré ment ç les eux".split(),
}

# Names that the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "Score",
    "key",
    "fingerprint",
    "n_lines",
    "rejected",
    "id_hash",
    "first",
    "count",
    "c0",
    "a.b `c`",
]


def prose(seed: int, n_words: int = 60, language: str = "aa") -> str:
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(n_words)
        )
        + "."
    )


LONG_TEXT = (
    "\n".join(prose(seed, 500) for seed in range(9000, 9200)) + " " + "kaki" * 50_000
)

# Null, empty, blank, non-alphabetic, non-ASCII and very long texts, a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r "),
    (904, "12 + 30 = 42"),
    (905, "ÉCOLE İstanbul\u00a0x 日本語 🙂 a\x00b ▁ <|endoftext|>"),
    (906, LONG_TEXT),
    (None, prose(907)),
    (908, prose(908)),
    (908, prose(908)),
    (-909, prose(909)),
    (-909, prose(910)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence] = (),
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to test for name collisions."""
    return table(spark, schema, rows).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
