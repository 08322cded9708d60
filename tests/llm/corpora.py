"""Small synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_local_df

# Column names the operators also use, added to test inputs to expose name collisions.
CLASHING_NAMES = "kept score label row word digest text_hash n count length group ids number lines dropped".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "one",
        "One two",
        "two  words ",
        "\ttabs\x0band\x0cother\rblanks\r\n",
    ),
    *(
        "no\xa0break wide\x85next\x1cfile",
        "ÉCOLE école İ ß ΟΔΥΣ",
        "ゾギ 😀😀 \0 nul",
        "it's we'll 'tis x'S 12ab34",
    ),
    *(
        "<|endoftext|> a  b\n\n c \n",
        "a　b 　c \xa0",
        "end.\nNext, (then)... done!?",
        "#*$%&|<> ###",
    ),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_words(
    rng: random.Random, n_words: int, n_distinct: int = 2000
) -> list[str]:
    """Generate words from two-letter syllables, skewed so that a few words are very frequent."""
    word_ids = (int(n_distinct ** rng.random()) for _ in range(n_words))
    return [
        "".join("tanerisolumadekipogu"[2 * int(digit) :][:2] for digit in str(word_id))
        for word_id in word_ids
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return "".join(
        word + rng.choice("      \n") for word in generate_words(rng, n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add the ``CLASHING_NAMES`` columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = create_local_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("mine"))).coalesce(
        n_partitions
    )


def make_edge_case_rows(long_words: int = 400_000) -> list[tuple]:
    """Return rows covering the edge-case texts, a multi-megabyte text, a duplicate row, a duplicate ID and null IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), generate_text(random.Random(0), long_words)),
    ]
    return [
        *rows,
        rows[5],
        (5, "the same id with another text"),
        (None, "One two"),
        (None, None),
    ]
