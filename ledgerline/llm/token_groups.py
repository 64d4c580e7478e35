"""Split two tokenizations of a block of documents into aligned groups at their shared token boundaries."""

from dataclasses import dataclass, fields
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_starts,
    unpack,
)
from ledgerline.llm.tokenizer_pair import TokenizerPair, Vocabularies, split_into_chunks

_BATCH_DOCUMENTS = 256


class Links(NamedTuple):
    """The linked token id pairs in each distinct chunk.

    A byte-identical pair uses its A id as its *slot*. Slots after A's last id are assigned to the block's remaining
    pairs.
    """

    slots: np.ndarray
    weights: np.ndarray
    """The number of co-occurrences that each entry represents."""
    offsets: np.ndarray
    """Per-chunk offsets into the entries."""
    others: np.ndarray
    """Pairs that are not byte-identical, packed as `a << 32 | b`."""


@dataclass(frozen=True)
class GroupedBlock:
    """Ragged arrays that map documents to chunks, distinct chunks to groups, and groups to A and B tokens."""

    document_sizes: np.ndarray
    chunks: np.ndarray
    chunk_sizes: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, pair: TokenizerPair, vocabularies: Vocabularies
    ) -> Self:
        """Encode and align the texts. A text is treated as empty if any of its chunks has no tokens."""
        chunks, offsets = split_into_chunks(texts)
        a, b = pair.encode(chunks.dictionary)
        a_ends = lengths_to_offsets(vocabularies.a_lengths[a.ids])
        b_ends = lengths_to_offsets(vocabularies.b_lengths[b.ids])
        end_counts = np.zeros(a_ends[-1] + 1, np.int8)
        end_counts[a_ends] += 1
        end_counts[b_ends] += 1
        a_splits = np.flatnonzero(end_counts[a_ends] == 2)
        b_splits = np.flatnonzero(end_counts[b_ends] == 2)
        chunk_sizes = np.diff(a_splits.searchsorted(a.offsets))
        chunk_ids = chunks.indices.to_numpy()
        sizes = np.diff(offsets)
        is_valid = row_sums(chunk_sizes[chunk_ids] == 0, offsets) == 0
        chunk_ids = chunk_ids[np.repeat(is_valid, sizes)]
        return cls(
            sizes * is_valid,
            chunk_ids,
            chunk_sizes,
            np.diff(a_splits),
            np.diff(b_splits),
            a.ids,
            b.ids,
        )

    @classmethod
    def unpacked(cls, arrays: list[bytes]) -> Self:
        """Deserialize a block from the output of `packed`."""
        return cls(*[unpack(array).view(np.int64) for array in arrays])

    def packed(self) -> list[bytes]:
        """Serialize the block for storage."""
        return [pack(getattr(self, field.name)) for field in fields(self)]

    def links(self, identity: np.ndarray) -> Links:
        """Return the Cartesian product of the A and B tokens within each group.

        Duplicate tokens in a group are aggregated first, so a long run of one character with no shared token boundary
        produces a few entries instead of a quadratic number.
        """
        a_ids, a_weights, a_sizes = _distinct_tokens(self.a_ids, self.a_sizes)
        b_ids, b_weights, b_sizes = _distinct_tokens(self.b_ids, self.b_sizes)
        fanout = np.repeat(b_sizes, a_sizes)
        b_indices = concat_ranges(
            np.repeat(lengths_to_offsets(b_sizes)[:-1], a_sizes), fanout
        )
        slots = np.repeat(a_ids, fanout)
        linked_b_ids = b_ids[b_indices]
        is_mismatch = identity[slots] != linked_b_ids
        pair_codes, other_pairs = pd.factorize(
            slots[is_mismatch] << 32 | linked_b_ids[is_mismatch]
        )
        slots[is_mismatch] = len(identity) + pair_codes
        offsets = lengths_to_offsets(a_sizes * b_sizes)[
            lengths_to_offsets(self.chunk_sizes)
        ]
        return Links(
            slots,
            np.repeat(a_weights, fanout) * b_weights[b_indices],
            offsets,
            other_pairs,
        )

    def holders(self, links: Links, n_slots: int) -> np.ndarray:
        """Return the document frequency of each slot's pair."""
        counts = np.zeros(n_slots, int)
        offsets = lengths_to_offsets(self.document_sizes)
        sizes = np.diff(links.offsets)
        for start in range(0, len(self.document_sizes), _BATCH_DOCUMENTS):
            batch_offsets = offsets[start : start + _BATCH_DOCUMENTS + 1]
            documents, chunks = _distinct_pairs(
                offsets_to_row_indices(batch_offsets),
                self.chunks[batch_offsets[0] : batch_offsets[-1]],
            )
            slots = links.slots[concat_ranges(links.offsets[chunks], sizes[chunks])]
            counts += np.bincount(
                _distinct_pairs(np.repeat(documents, sizes[chunks]), slots)[1],
                minlength=n_slots,
            )
        return counts

    def per_document(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum `values` per document, where `offsets` delimits the values of each distinct chunk."""
        return row_sums(
            row_sums(values, offsets)[self.chunks],
            lengths_to_offsets(self.document_sizes),
        )

    def written(self) -> pa.Array:
        """Serialize each document's groups as `a1,a2|b1;a3|b2,b3`."""
        id_strings = pa.array(
            np.arange(max(self.a_ids.max(initial=0), self.b_ids.max(initial=0)) + 1)
        ).cast(pa.string())
        a = _join_text_groups(id_strings.take(self.a_ids), self.a_sizes, ",")
        b = _join_text_groups(id_strings.take(self.b_ids), self.b_sizes, ",")
        chunks = _join_text_groups(
            pc.binary_join_element_wise(a, b, "|"), self.chunk_sizes, ";"
        )
        return _join_text_groups(chunks.take(self.chunks), self.document_sizes, ";")


def _distinct_tokens(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, their occurrence counts, and the number of distinct ids per group."""
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True
    )
    return keys & 0xFFFFFFFF, counts, np.bincount(keys >> 32, minlength=len(sizes))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(left << 32 | right)
    keys = keys[run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _join_text_groups(texts: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(sizes).astype(np.int32), texts),
        separator,
    )
