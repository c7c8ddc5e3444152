"""Small corpora for the tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.llm.queries import SCHEMAS

COMMON_WORDS = "the of and to in is that with".split()

# Invented words used as placeholders for insults.
INSULTS = [
    stem + suffix
    for stem in ("grumph", "zorblak", "snivv")
    for suffix in ("", "er", "ish", "head")
]

# Edge cases for tokenizers, splitters and hash functions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "the",
    "It's 2,048 o'clock!!  They'll   say: \"so...\"\r\n\r\n  done.  ",
    "naïve café é . ́x ǅ İstanbul ΟΔΟΣ ß, ×.",
    "no break  and   wide　 space \u0085 next \x1c\x1f file\x0b\x0c",
    "日本語のテキスト、句読点。 한국어 텍스트 😀👍🏽 𝔘 \U0010ffff",
    "a <|endoftext|> b  <|endoftext|>c.<|startoftext|> <|ENDOFTEXT|> <|endof",
    "nul\x00byte \x00 ### a#b $$$ <b>&amp;</b> | * %",
    "a" * 5000,
    "the " * 3000,
    "line\nline\n line\nline\n\n\nline\r\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generate synthetic text from common words and a random vocabulary."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(3, 9)))
            for _ in range(3000)
        ]

    def word(self) -> str:
        return self.choice(COMMON_WORDS if self.random() < 0.35 else self.vocabulary)

    def prose(self, n_words: int) -> str:
        return "".join(
            self.word() + self.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
            for _ in range(n_words)
        )

    def edited(
        self, text: str, n_edits: int, replacements: list[str] | None = None
    ) -> str:
        tokens = text.split(" ")
        for i in self.sample(range(len(tokens)), n_edits):
            tokens[i] = self.choice(replacements or self.vocabulary)
        return " ".join(tokens)


def junk(generator: TextGenerator, variant: int) -> str:
    """Generate low-quality text using one of three corruption patterns."""
    text = generator.prose(100)
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
    ][variant % 3]


def documents(
    spark: SparkSession,
    texts: list[str | None],
    sources: list[str | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    rows = [
        (i, text, None, sources and sources[i], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*names, "document", "_salt", "a.b c")),
    )


def labels(spark: SparkSession, column: str, values: list[int | None]) -> DataFrame:
    return create_small_df(spark, enumerate(values), f"doc_id bigint, {column} int")


@contextmanager
def small_arrow_batches(spark: SparkSession, n_rows: int) -> Iterator[None]:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", n_rows)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df: DataFrame) -> bool:
    return not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
