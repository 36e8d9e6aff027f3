"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "rows",
        "copies",
        "size",
        "draw",
        "stratum",
        "words",
        "seed",
        "position",
    ),
    *(
        "shard",
        "start",
        "text_hash",
        "score",
        "part",
        "count",
        "leaf",
        "_salt",
        "it",
        "a.b",
    ),
)
SYLLABLES = {
    "north": ("sk", "jor", "ha", "vik", "ø", "lund", "ber", "tr"),
    "south": ("ma", "lo", "ci", "ñe", "ra", "do", "qui", "és"),
    "east": ("жа", "ко", "ми", "ст", "ру", "ны"),
}


def table(spark: SparkSession, rows: list, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a three-partition DataFrame from tuples, filling missing trailing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def random_words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(random_words(rng, num_words, language))


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, and duplicate rows and ids."""
    rng = Random(99)
    duplicate_row = (9005, random_text(rng, 30), "north", "web")
    return [
        (9000, None, "north", "web"),
        (9001, "", None, "web"),
        (9002, " \t\n\x0b", "north", None),
        (9003, "12 34 -- !", "north", "web"),
        (9004, random_text(rng, 60_000), "north", "books"),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 30), "north", "web"),
        (9006, random_text(rng, 40), "north", "web"),
        (-7, random_text(rng, 25), None, None),
        (None, random_text(rng, 20), "north", "web"),
        (None, None, None, None),
    ]
