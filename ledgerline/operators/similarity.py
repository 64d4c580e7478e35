"""Set similarity join using MinHash locality-sensitive hashing (LSH)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    xxhash64,
)

from ledgerline.operators.joins import lookup_join, salted_join
from ledgerline.sources.scratch import materialize

# Maximum false negative rate at the threshold. With a threshold of 0.6, the rate at similarity 0.8 is 1 in 100,000.
_MISS_RATE = 0.05
# A longer signature would disable whole-stage codegen for the aggregation.
_SIGNATURE_LENGTH = 96


def choose_bands(
    threshold: float, miss_rate: float, signature_length: int
) -> tuple[int, int]:
    """Return the number and width of MinHash bands with a false negative rate of at most `miss_rate` at `threshold`.

    Uses the widest bands that fit in `signature_length` values, as these produce the fewest false positives. If the
    threshold is too low for that length, the signature is made longer.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "a similarity must be above 0 and at most 1, and a miss rate between 0 and 1"
        )

    def required_bands(band_width: int) -> int:
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_width)))
            if threshold < 1
            else 1
        )

    band_width = 1
    while (band_width + 1) * required_bands(band_width + 1) <= signature_length:
        band_width += 1
    return required_bands(band_width), band_width


def similar_sets(elements: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find set pairs (`a` < `b`) with a Jaccard `similarity` of at least `threshold`, and their exact `shared` count.

    `elements` must have distinct (`set_id`, `element`) rows. Candidate pairs come from MinHash bands, which avoids a
    self-join on `element`. Identical sets are deduplicated to one representative (`leader`) for search and verification.
    """
    num_bands, band_width = choose_bands(threshold, _MISS_RATE, _SIGNATURE_LENGTH)
    signatures = materialize(
        _compute_signatures(elements, num_bands, band_width).filter(
            col("size") >= min_size
        )
    )
    unique_sets = materialize(
        signatures.groupBy("size", "digest", "bands").agg(
            F.min("set_id").alias("leader")
        )
    )
    id_mapping = lookup_join(
        signatures, unique_sets, ["digest", "size", "bands"], "inner"
    ).select("leader", "set_id")

    banded = unique_sets.select(explode("bands"), "leader", "size")
    candidates = (
        salted_join(
            banded.toDF("band", "a", "size_a"),
            banded.toDF("band", "b", "size_b"),
            ["band"],
            "a",
        )
        .filter(
            (col("a") < col("b"))
            & (least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold)
        )
        .select("a", "b", expr("size_a + size_b AS sizes"))
        .distinct()
    )
    verified = (
        candidates.join(elements.withColumnRenamed("set_id", "a"), "a")
        .join(elements.withColumnRenamed("set_id", "b"), ["b", "element"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS similarity")
        .filter(col("similarity") >= threshold)
    )
    return (
        verified.union(unique_sets.selectExpr("leader", "leader", "size", "1D"))
        .join(id_mapping.toDF("a", "first"), "a")
        .join(id_mapping.toDF("b", "second"), "b")
        .filter("a != b OR first < second")
        .selectExpr(
            "least(first, second) AS a",
            "greatest(first, second) AS b",
            "shared",
            "similarity",
        )
    )


def _compute_signatures(
    elements: DataFrame, num_bands: int, band_width: int
) -> DataFrame:
    """Compute each set's `size`, element `digest` and MinHash `bands`, all partially aggregated before the shuffle."""

    def band_hash_sql(band_index: int) -> str:
        min_hashes = (
            f"min(xxhash64({band_index * band_width + i}, token))"
            for i in range(band_width)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    return (
        elements.select("set_id", xxhash64("element").alias("token"))
        .groupBy("set_id")
        .agg(
            count("*").alias("size"),
            bit_xor("token").alias("digest"),
            expr(f"array({', '.join(map(band_hash_sql, range(num_bands)))}) AS bands"),
        )
    )
