"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\n",
    "no\xa0break em\x1cfile\x85next \x00 nul",
    "İstanbul ΟΔΟΣ straße é 漢字かな 👩‍🔬",
    "12 345 !?",
]
SYLLABLES = {
    "xa": "ka ri mo tu na lo pe".split(),
    "xb": "sch ung ber ö ei tz pf".split(),
    "xc": "é eau oi ç ment que ê".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, language: str = "xa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "xb"
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents, using each text's index as its ``doc_id``."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in column_names])
