"""Helpers for building small test corpora. All text, credentials and PII are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tests.rows import arrow_table, table

_LONG, _TEXT = pa.int64(), pa.string()
DOCUMENTS = from_arrow_schema(
    pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    )
)
EMBEDDINGS = from_arrow_schema(
    pa.schema({"vec_id": _LONG, "embedding": pa.list_(pa.float64())})
)
LABELS = from_arrow_schema(pa.schema({"doc_id": _LONG, "quality": pa.int32()}))

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row record size kept score shard slot origin file first rate seed mix _salt a.b".split()

_COMMON_WORDS = (
    "the the the the of of and and to a in is that it for was on with".split()
)


def prose(seed: int, length: int = 120) -> str:
    """Generate text from random words and English stop words, split into sentences and lines."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        random_word = "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else random_word
        if index % 12 == 0:
            return word.capitalize() + " "
        return word + (".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " ")

    return "".join(map(generate_word, range(length))).strip()


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    """Replace ``num_changes`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = "".join(rng.choices("bcfgjkmp", k=7))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " ONE\n",
    "Été\xa0à 😀 İstanbul \u212a ΟΔΟΣ e\u0301 \u0301x <|endoftext|> it's\x00\x1c\x85",
    "a b c a b c\na b c a b c\n\n \n \na b c a b c\r\n#*$%&|<>",
    "x" * 30_000,
    "la " * 5_000,
    prose(0, 40_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a duplicate row, an ID with two texts, null IDs and a null row."""
    rows = [
        (n, text, "en", f"s{n % 3}", None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [(50, prose(1), None, None, 1)] * 2 + [
        (51, prose(n), "xx", "", 0) for n in (2, 3)
    ]
    return [
        *rows,
        *duplicates,
        (None, prose(4), "en", "s0", 5),
        (None, prose(5)),
        (None,),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_table(
    data_dir: Path, name: str, schema: StructType, rows: Iterable[tuple]
) -> str:
    """Write the rows as a Parquet table in ``data_dir`` and return the directory path."""
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(arrow_table(schema, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df)
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
