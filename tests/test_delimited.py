"""Tests for reading CSV files across many input splits, using Python's reader as the reference."""

import csv
import gzip
import io
import random

import pytest
from ledgerline.sources import records
from ledgerline.sources.tables import Table


def random_rows(count):
    """Generate rows of random strings, plus long values, one of which spans many splits and resembles CSV records."""
    rng, fragments = random.Random(0), [*'ab é,,""\n\n\r#\\', "\r\n", '","', "7"]
    rows = [
        (row_id, *["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in "ab"])
        for row_id in range(count)
    ]
    return [*rows, (count, "1,x,y\n\n" * 300, "z"), (count + 1, "w" * 3000, "z")]


def with_default_splits(func, configure):
    """Wrap a function to restore the default split size, so small splits apply to the CSV but not intermediate results."""

    def wrapper(*args):
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return func(*args)

    return wrapper


@pytest.mark.parametrize("encoding", ["cp1252", "latin-1", "koi8-r", "ascii"])
def test_code_page_decoding_matches_python_for_every_byte(spark, encoding):
    lines = spark.range(256, numPartitions=1).selectExpr(
        "CAST(unhex(hex(id)) AS string) AS value"
    )
    expected = [
        (char, char == "\ufffd")
        for char in bytes(range(256)).decode(encoding, "replace")
    ]
    assert (
        lines.select(*records._decode_line(lines["value"], encoding)).collect()
        == expected
    )
