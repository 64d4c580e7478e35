"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases found in each language's sample; its own language needs the fewest phrases.
Larger samples shorten every parse, so phrase counts are weighted by the bits needed to encode a match in the sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod

from ledgerline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)
from ledgerline.llm.corpus import (
    Columns,
    map_groups,
    map_slices,
    make_text_udf,
    sanitize_text,
)
from ledgerline.llm.suffix_automaton import Segments, SuffixAutomaton
from ledgerline.llm.words import SPACE, utf8_bytes

UNDETERMINED = "und"

_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else SPACE for byte in range(256)
).lower()
_EXCERPTS_SCHEMA = "lang string, turn long, lot long, number long, excerpt binary"
_EXCERPT_BYTES = 256
_LANES = 256
_SLICE_BYTES = 2**23
_LENGTH_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and per-phrase cost in bits for each language, sorted by language name."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    phrase_bits: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct with the text's most likely `lang` and its `score`, a normalized likelihood from 0 to 1.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go to
        the first language by name. Predictions depend only on the text, so duplicate rows get the same result.
        Neither texts nor phrases are truncated.
        """
        return make_text_udf(
            self._predict, "struct<lang string, score double>", _SLICE_BYTES
        )(text)

    def count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        segments = Segments.of(*_normalize_letters(texts))
        counts = [
            np.bincount(segments.owners, automaton.count_phrases(segments), len(texts))
            for automaton in self.automata
        ]
        return np.column_stack(counts)

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            costs = (
                self.count_phrases(texts) * self.phrase_bits / self.phrase_bits.mean()
            )[has_letters]
            labels[has_letters] = np.array(self.languages, object)[costs.argmin(axis=1)]
            scores[has_letters] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_languages(
    labelled_docs: DataFrame, sample_bytes: int = 2**16, max_languages: int = 256
) -> LanguageModel:
    """Fit a language identification model on a sample of up to `sample_bytes` of `text` per `lang`.

    Each normalized text is split into short excerpts. Excerpts are sampled round-robin across texts in hash order until
    the sample is full or none remain, so no single document dominates and duplicate texts count once. Other columns
    are ignored, as are rows with a null language or no letters. Empty input produces a model with no languages.
    Raises `ValueError` for more than `max_languages` languages, which bounds the size of the model sent to tasks.
    """
    training_df = labelled_docs.select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    )
    training_df = training_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sample_fn = partial(_sample_partition, sample_bytes)
    sampled_df = map_slices(
        training_df, _extract_excerpts, _EXCERPTS_SCHEMA
    ).mapInArrow(sample_fn, _EXCERPTS_SCHEMA)
    sampled_df = sampled_df.repartition(pmod("lot", lit(_LANES))).mapInArrow(
        sample_fn, _EXCERPTS_SCHEMA
    )

    def build_automaton(group: pa.Table) -> Columns:
        excerpts = _take_first_excerpts(group, sample_bytes).sort_by(
            [("lot", "ascending"), ("number", "ascending")]
        )
        sample = b"".join(excerpts["excerpt"].to_pylist())[:sample_bytes]
        automaton = SuffixAutomaton.of(sample)
        return {
            "lang": group["lang"][:1],
            "size": [len(sample)],
            "transitions": [automaton.transitions.tobytes()],
        }

    automata_df = map_groups(
        sampled_df,
        ["lang"],
        build_automaton,
        "lang string, size long, transitions binary",
    )
    model_rows = automata_df.orderBy("lang").limit(max_languages + 1).collect()
    if len(model_rows) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    return LanguageModel(
        [row["lang"] for row in model_rows],
        [
            SuffixAutomaton(np.frombuffer(row["transitions"], np.int32).reshape(-1, 3))
            for row in model_rows
        ],
        np.array([math.log2(row["size"]) + _LENGTH_BITS for row in model_rows]),
    )


def _extract_excerpts(docs: pa.RecordBatch) -> Columns:
    """Split texts into excerpts indexed by `number`. The text hash (`lot`) determines their sampling round (`turn`)."""
    data, offsets = _normalize_letters(
        pc.binary_join_element_wise(docs["text"].cast(pa.string()), "", " ")
    )
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(data[start:end]) >> 1
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    counts = -(-np.diff(offsets) // _EXCERPT_BYTES)
    doc_idx = np.repeat(np.arange(len(docs)), counts)
    excerpt_idx = concat_ranges(np.zeros_like(counts), counts)
    bounds = np.append(
        offsets[doc_idx] + excerpt_idx * _EXCERPT_BYTES, len(data)
    ).astype(np.int32)
    return {
        "lang": docs["lang"].take(doc_idx),
        "turn": (excerpt_idx - hashes[doc_idx]) % counts[doc_idx],
        "lot": hashes[doc_idx],
        "number": excerpt_idx,
        "excerpt": pa.Array.from_buffers(
            pa.binary(), len(doc_idx), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ),
    }


def _sample_partition(
    sample_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's candidate excerpts, holding only the candidates and one batch in memory."""
    candidates = []
    for batch in batches:
        candidates = _take_first_excerpts(
            pa.Table.from_batches([*candidates, batch]), sample_bytes
        ).to_batches()
    yield from candidates


def _take_first_excerpts(excerpts: pa.Table, sample_bytes: int) -> pa.Table:
    """Deduplicate excerpts and take them in (`turn`, `lot`) order until each language reaches `sample_bytes`."""
    langs = excerpts["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    sort_keys = [excerpts["lot"].to_numpy(), excerpts["turn"].to_numpy(), langs]
    order = np.lexsort(sort_keys)
    order = order[run_starts(*[key[order] for key in sort_keys])]
    offsets = lengths_to_offsets(
        pc.binary_length(excerpts["excerpt"]).to_numpy()[order]
    )[:-1]
    return excerpts.take(
        order[offsets - offsets[langs[order].searchsorted(langs[order])] < sample_bytes]
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased text bytes and offsets, collapsing ASCII non-letters to a single space after each word."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_letter = data != SPACE
    keep_mask = np.concatenate([[False], is_letter])
    keep_mask[offsets] = False
    keep_mask = keep_mask[:-1] | is_letter
    return data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))
