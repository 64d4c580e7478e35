"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages except the
last preserve the input schema. Each stage's output is checkpointed to shared storage as Parquet, so losing an executor
only requires recomputing part of one stage.

Null text is treated as empty, text is never truncated, and empty input produces empty output. Deduplication keeps the
document or passage with the smallest `doc_id`. From the second stage on, rows with the same id are treated as one
document; rows with a null id are never considered duplicates. Extra columns are passed through regardless of name,
except that the last stage overwrites any existing `taken` and `epoch` columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerline.cli import main
from ledgerline.llm.decontamination import drop_contaminated, find_leaks
from ledgerline.llm.inputs import read_quality_labels, read_table
from ledgerline.llm.jobs import SOURCE_WEIGHTS
from ledgerline.llm.mixing import assign_cyclic_weights, mix_documents
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.passages import remove_repeats, find_repeats
from ledgerline.llm.quality import PASS_THRESHOLD, fit_quality
from ledgerline.sources.scratch import IntermediateStore


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier. Keeps all documents unless both good and bad labels exist."""
    return docs.filter(
        fit_quality(docs, read_quality_labels(spark, data_dir)).score()
        >= PASS_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 50 words from all but their first document, and update `n_chars`."""
    return remove_repeats(docs, find_repeats(docs), length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its `epoch` and sampled word count (`taken`)."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix."""
    docs = read_table(spark, data_dir, "documents")
    previous_outputs = []
    with IntermediateStore() as checkpoints:
        for _, stage in STAGES:
            docs = checkpoints.store(stage(spark, docs, data_dir))
            checkpoints.drop(*previous_outputs)
            previous_outputs = [docs]
        return checkpoints.keep(docs)


if __name__ == "__main__":
    main(["run", *sys.argv[1:]], {"run": run})
