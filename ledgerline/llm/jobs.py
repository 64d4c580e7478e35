"""Entry points for the corpus operators. Each reads its tables from `<data_dir>/<table>.parquet`."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgerline.llm.collocations import PhraseRule, mine_collocations
from ledgerline.llm.corpus import repartition_small_input
from ledgerline.llm.decontamination import find_leaks, build_leak_report
from ledgerline.llm.inputs import in_fold, is_test_row, read_quality_labels, read_table
from ledgerline.llm.language_id import fit_languages
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.lines import LineRule, find_repeated_lines, build_line_report
from ledgerline.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.neighbours import build_index, nearest_neighbours
from ledgerline.llm.passages import PassageRule, find_repeats, build_repeat_report
from ledgerline.llm.quality import PASS_THRESHOLD, fit_quality
from ledgerline.llm.token_alignment import align_tokens
from ledgerline.llm.token_counts import BytePairVocabulary, count_tokens
from ledgerline.llm.tokenizer_pair import TokenizerPair
from ledgerline.llm.url_filter import classify_urls, create_rule_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
    block: Sequence[str] = ("net/", "example.com/de/"),
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to host trust."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, allow, block)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, reject_share: float | None = None
) -> DataFrame:
    """Score each document's quality from 0 to 1, and predict 1 for those that meet the pass threshold.

    A 25% test split is held out from training so that the predictions can be evaluated on it.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_quality_labels(spark, data_dir), reject_share)
    scored = repartition_small_input(docs).select(
        "doc_id", is_test_row().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= PASS_THRESHOLD).cast("int"))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, edit_share: float = 0.2
) -> DataFrame:
    """Report the exact and fuzzy benchmark matches in each document, with their positions."""
    docs = read_table(spark, data_dir, "documents")
    return build_leak_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"), edit_share)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix. Weights are assigned to sources round-robin."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs, weights),
        ["doc_id", "source"],
        max_epochs=max_epochs,
        seed=seed,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained on 90% of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), ~in_fold(0, 10), order)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the `k` nearest neighbours by cosine similarity for each vector whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_every == 0), k
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, model: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit.

    `model` is the path to a SentencePiece file and defaults to `$TOKENIZER_DIR/piece_bpe_32k.model`.
    """
    path = model or _tokenizer_file("piece_bpe_32k.model")
    counts = count_tokens(
        repartition_small_input(read_table(spark, data_dir, "documents")),
        BytePairVocabulary.read(spark, path),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the 25% test split."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    model = fit_languages(docs.filter(~is_test_row()))
    predictions = docs.select(
        "doc_id", is_test_row().alias("held_out"), model.predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 2,
    similarity: float = 0.8,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and keep the first document in each cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, similarity
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Report the long passages each document duplicates from earlier documents, along with its deduplicated text."""
    docs = read_table(spark, data_dir, "documents")
    return build_repeat_report(docs, find_repeats(docs, PassageRule(min_words)))


def repeated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_characters: int = 40,
    min_documents: int = 5,
) -> DataFrame:
    """Count the lines dropped from each document for appearing in many others, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    report = build_line_report(
        docs, find_repeated_lines(docs, LineRule(min_characters, min_documents))
    )
    return report.selectExpr(
        "doc_id",
        "n_lines",
        "CAST(size(dropped) AS long) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
) -> DataFrame:
    """Rank each language's phrases by the ratio of observed frequency to the frequency expected from their parts."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), PhraseRule(top, min_count, max_words)
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    byte_level: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output for each document, and report how common its alignment links are in the corpus.

    The tokenizer files default to `byte_bpe_50k.json` and `piece_bpe_32k.model` in `$TOKENIZER_DIR`.
    """
    paths = byte_level or _tokenizer_file(
        "byte_bpe_50k.json"
    ), model or _tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), TokenizerPair.read(spark, *paths)
    ).documents()
    return aligned.withColumn(
        "groups_sha256", expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")


def _tokenizer_file(name: str) -> str:
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
