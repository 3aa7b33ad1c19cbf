"""Small test corpora. All text is synthetic, including the insults and credentials."""

import os
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.sources.tables import small_table

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion".split(),
    "de": "sch ei ch ung keit ver ü ö ß der pf tz".split(),
    "fr": "é è eau que ment oi ou ç aux ier le ai".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !?",
    "  two  spaces   and\n\n lines \n",
    "it's we'll don't \x00 \x1f\x85 a\xa0 \xa0 b  c",
    "Émile STRASSE straße İ \U0001f9f6\U0001f9f6 漢字 かな � \U0010ffff",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|> \N{LOWER ONE EIGHTH BLOCK} x\N{LOWER ONE EIGHTH BLOCK} y",
    "a" * 3000,
    "ab " * 700 + " " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "version block bucket row key keys tile cell label root node part place size salt rank sha payload original copies"
    " removed kept kept_text ids decoded pieces secrets SCORE ambiguous component_id n_links n_shingles offset _place"
).split()


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        return "".join(
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4))
        ) + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to `texts` and add edge-case texts, duplicate rows, and duplicate, null and extreme IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    edge_case_id_rows = [
        (None, texts[0]),
        (None, texts[1]),
        (None, None),
        (-(2**63), texts[2]),
        (2**63 - 1, texts[3]),
    ]
    return [*rows, rows[0], rows[0], (1, texts[4]), *edge_case_id_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        ),
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string")
    )


def embeddings(spark: SparkSession, rows: list[tuple] | np.ndarray) -> DataFrame:
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    return with_conflicting_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def sample_corpus_path() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
