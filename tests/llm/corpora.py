"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size taken row rank lot range before digest bucket buckets pivot task node parent root kept seed start hits "
    "source_size passages remainder host path rule verdict domain good level cell vector shard n_tokens block _route"
).split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def random_words(length: int, seed: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnprst", k=rng.randint(2, 9)))
        for _ in range(length)
    ]


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [f"new{seed}x{i}"] * num_added
    return words


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def levenshtein(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute the edit distance to `text`, or to its closest substring if `anywhere`, using the full DP table."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
