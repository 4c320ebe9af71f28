"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu na po ré si tu ver wan zß ño".split()

# Column names that the operators use internally.
CLASHING_NAMES = "row count chunk block size shard slot site lines keys score length offset original before".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [".", ","]) for word in words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a DataFrame of ids and texts with at most three partitions."""
    schema = pa.schema({key: pa.int64(), text_col: pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "x"),
    (5, "ONE two three \U0001f600 é \x00 <|endoftext|> it's 12"),
    (6, generate_text(6, 120)),
    (6, generate_text(6, 120)),
    (7, "a first version"),
    (7, "b second version"),
    (7, None),
    (None, generate_text(8, 50)),
    (-(2**63), generate_text(6, 120)),
    (2**63 - 1, generate_text(6, 120).upper()),
    (9, generate_text(9, 60_000)),
    (10, "ha " * 40_000),
    (11, "z" * 100_000),
]

# Expected texts after dropping null ids, replacing null texts with "" and deduplicating by id.
EDGE_CASE_TEXTS = dict(
    sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    )
)
