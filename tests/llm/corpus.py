"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Extra input columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "ids",
    "result",
    "version",
    "spans",
    "found",
    "member",
    "others",
    "n_words",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two joined WORDS",
    "1234 5678 !!! #$%",
    "漢字だけの文 📦📦 naïve ÉCOLE wide \x00 nul",
    "it's <|endoftext|> they'll  \n\n  go,.on\r\n",
    "x" * 700,
    "la " * 400,
    "tick tock " * 150,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> list[str]:
    """Generate random words of one to four syllables. Short words repeat frequently."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_overlapping_docs(seed: int, documents: int = 60) -> list[tuple]:
    """Generate documents with overlapping passages, followed by edge-case texts, duplicate rows and null IDs."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 60) for _ in range(4)]

    def generate_text() -> str:
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(30)
            words += (
                generate_words(rng, rng.randrange(20))
                + rng.choice(passages)[start : start + rng.randrange(45)]
            )
        separators = [" "] if rng.random() < 0.8 else [" ", " ", "\n", " \t"]
        return "".join(word + rng.choice(separators) for word in words)

    texts = [generate_text() for _ in range(documents)]
    texts += [
        *texts[:3],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 40)),
    ]
    rows = list(zip(rng.sample(range(-(10**17), 10**17), len(texts)), texts))
    return [*rows, rows[-1], rows[4], (None, texts[5]), (None, None)]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to two partitions and with `CONFLICTING_COLUMNS` added."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows],
        to_arrow_schema(StructType.fromDDL(schema)),
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])
    )
