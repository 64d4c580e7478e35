"""A byte-level tokenizer (A) paired with a SentencePiece tokenizer (B), and their guaranteed shared token boundaries.

Texts are split into *chunks*, each a word with its leading space. Neither tokenizer uses context across a chunk
boundary, so only the distinct chunks of a batch need to be encoded and aligned.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.arrays import lengths_to_offsets, row_sums
from ledgerline.llm.words import SPACE, utf8_bytes
from ledgerline.sources.storage import Storage

# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that represent themselves in byte-level vocabularies. The rest map to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.array(
    [byte <= SPACE or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_SPACE_MARKER = "▁"
_SHORT_CHUNK_LENGTH = 256
_CHUNK_BATCH_SIZE = 2**14


class Tokens(NamedTuple):
    """The flattened token ids of several chunks, with per-chunk offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def only(self, chunk_mask: np.ndarray) -> Self:
        """Keep the tokens of the chunks selected by `chunk_mask`, leaving the other chunks empty."""
        counts = np.diff(self.offsets)
        return self._make(
            (
                self.ids[np.repeat(chunk_mask, counts)],
                lengths_to_offsets(counts * chunk_mask),
            )
        )


@dataclass(frozen=True)
class Vocabularies:
    """The vocabulary metadata needed for alignment."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    """The byte length of each token."""
    identity: np.ndarray
    """Maps each A id to the B id with identical bytes, or -1."""


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, and each tokenizer's token bytes indexed by id."""

    a_file: str
    b_file: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    a_ranks: dict[bytes, int]

    @classmethod
    def read(cls, spark: SparkSession, a_path: str, b_path: str) -> Self:
        """Load a `.json` and a `.model` file from any paths the session can read. Executors do not need access."""
        return cls.parse(
            Storage(spark, a_path).read_bytes().decode(),
            Storage(spark, b_path).read_bytes(),
        )

    @classmethod
    def parse(cls, a_file: str, b_file: bytes) -> Self:
        """Parse a plain byte-level BPE tokenizer and a model whose pieces do not span words. Reject any others."""
        config = json.loads(a_file)
        processor = SentencePieceProcessor(model_proto=b_file)
        vocab = config["model"]["vocab"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
        )
        if not is_supported or not all(
            token["special"] for token in config["added_tokens"]
        ):
            raise ValueError(
                "the first tokenizer must be byte-level, without a normaliser or added words"
            )
        merged_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)):
            raise ValueError(
                "the first tokenizer must number its tokens in the order of its merges"
            )
        a_bytes = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        ranked_ids = [
            *merged_ids,
            *[token_id for token_id, token in a_bytes.items() if len(token) == 1],
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]
        if any(b" " in token.lstrip(b" ") for token in b_bytes):
            raise ValueError(
                "the second tokenizer must not have pieces that span words"
            )
        a_tokens = pa.array(
            map(a_bytes.get, range(max(a_bytes) + 1)), pa.large_binary()
        ).fill_null(b"")
        return cls(
            a_file,
            b_file,
            a_tokens,
            pa.array(b_bytes, pa.large_binary()),
            {a_bytes[i]: i for i in ranked_ids},
        )

    def vocabularies(self) -> Vocabularies:
        """Build the alignment metadata. B prefers a piece, which has the higher id, to an equal byte-fallback token."""
        a_tokens = self.a_bytes.to_pylist()
        b_tokens = self.b_bytes.to_pylist()
        b_ids = {token: token_id for token_id, token in enumerate(b_tokens)}
        identity = np.array([b_ids.get(token, -1) for token in a_tokens])
        return Vocabularies(
            np.array([*map(len, a_tokens)]), np.array([*map(len, b_tokens)]), identity
        )

    def encode(self, chunks: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each chunk with A and B. A chunk that fails to round-trip in either gets no tokens on both sides.

        Short chunks limited to the stable Unicode range below U+0500 use tiktoken, which returns the same ids as
        `tokenizers` in a third of the time.
        """
        hf_tokenizer = Tokenizer.from_str(self.a_file)
        processor = SentencePieceProcessor(model_proto=self.b_file)
        hf_tokenizer.encode_special_tokens = True
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        fast_encoder = tiktoken.Encoding(
            "a",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self.a_ranks,
            special_tokens={},
        )

        def encode_a(chunk: str) -> list[int]:
            if len(chunk) < _SHORT_CHUNK_LENGTH and (
                chunk.isascii() or ord(max(chunk)) < 0x500
            ):
                return fast_encoder.encode_ordinary(chunk)
            return hf_tokenizer.encode(chunk, add_special_tokens=False).ids

        a = _encode_chunks(chunks, lambda batch: [*map(encode_a, batch)])
        b = _encode_chunks(
            chunks,
            lambda batch: processor.encode(
                [chunk[1:] for chunk in batch], num_threads=1
            ),
        )
        is_lossless = _tokens_match_chunks(
            a, self.a_bytes, chunks
        ) & _tokens_match_chunks(b, self.b_bytes, chunks)
        return a.only(is_lossless), b.only(is_lossless)


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and return its dictionary-encoded chunks, with per-text offsets.

    Texts are split before each space that is neither preceded by a space nor followed by whitespace.
    """
    data, text_offsets = utf8_bytes(texts)
    data = np.insert(data, text_offsets[:-1], SPACE)
    text_offsets = text_offsets + np.arange(len(text_offsets))
    space_indices = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = (
        data[space_indices - 1] != SPACE
    ) & ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), chunk_offsets.searchsorted(text_offsets)


def _encode_chunks(
    chunks: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> Tokens:
    batches = (
        chunks[start : start + _CHUNK_BATCH_SIZE].to_pylist()
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    )
    id_lists = pa.concat_arrays(
        [pa.array(encode(batch), pa.large_list(pa.int64())) for batch in batches]
    )
    return Tokens(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())


def _tokens_match_chunks(
    tokens: Tokens, token_bytes: pa.Array, chunks: pa.Array
) -> np.ndarray:
    """Return whether each chunk's tokens decode back to its original bytes."""
    decoded = token_bytes.take(tokens.ids)
    offsets = lengths_to_offsets(
        row_sums(pc.binary_length(decoded).to_numpy(), tokens.offsets)
    )
    joined = pa.Array.from_buffers(
        pa.large_binary(),
        len(chunks),
        [None, pa.py_buffer(offsets), decoded.buffers()[2]],
    )
    return pc.equal(joined, chunks.cast(pa.large_binary())).to_numpy(
        zero_copy_only=False
    )
