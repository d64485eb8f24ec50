"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke mi lo su dra né ßt ño ça ri tu ven os".split()
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row rank cleaned finding prediction fingerprints count shard start end kind spans chunk "
    "node digest score ids side place"
).split()


def generate_text(seed: object, words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows and IDs, unusual characters, and one very long text."""
    duplicate_row = (9004, generate_text("repeated", 90))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c\n"),
        (9003, "1 2 3 ..."),
        duplicate_row,
        duplicate_row,
        (9004, generate_text("same id, other text", 20)),
        (None, generate_text("no id", 30)),
        (None, None),
        (-(2**63), "É́  x  \x00y 😀\r\n\nIT'S  a,b.\nc <|endoftext|> 字 é  "),
        (2**63 - 1, f"{'w' * 70}a {'w' * 70}b " + "é" * 700),
        (9005, generate_text("long", 45_000)),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that expose name collisions."""
    docs = spark.createDataFrame(list(rows), schema).coalesce(3)
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
