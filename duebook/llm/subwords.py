"""Word splitting and subword tokenization with a public byte-pair encoding (BPE) vocabulary."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from duebook.llm.batches import flatten_text_bytes, concat_ranges, start_offsets

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# BPE merges stay within a word and its leading space. Long words are split every 64 characters.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read subwords in id order from a ``.tiktoken`` rank file, by default in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranked = sorted(
        map(bytes.split, file.read_bytes().splitlines()), key=lambda row: int(row[1])
    )
    return [base64.b64decode(token_b64) for token_b64, _ in ranked]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded lowercase words of a batch of texts; ``numbers`` indexes ``distinct``."""

    distinct: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def total_per_text(self, distinct_word_values: np.ndarray) -> np.ndarray:
        values = np.append(distinct_word_values.take(self.numbers), 0)
        return np.where(
            self.per_text, np.add.reduceat(values, start_offsets(self.per_text)), 0
        )


class SubwordEncoder:
    """Encodes each distinct word once. The end-of-text id, ``end``, equals the vocabulary size."""

    def __init__(self, vocabulary: list[bytes]):
        ranks = {subword: rank for rank, subword in enumerate(vocabulary)}
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._starts_word = np.array(
            [subword.startswith(b" ") for subword in vocabulary]
        )
        self.end = len(vocabulary)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word."""
        prefixed_bytes, _ = flatten_text_bytes(pc.utf8_replace_slice(words, 0, 0, " "))
        ids = self._encoding.encode_to_numpy(prefixed_bytes.tobytes().decode()).astype(
            np.int32
        )
        return ids, np.diff(np.flatnonzero(self._starts_word[ids]), append=len(ids))

    def encode_texts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, including ``end``."""
        ids, counts = self.encode_words(words.distinct)
        ids = np.append(ids, np.int32(self.end))
        counts = np.append(counts, 1)
        word_idx = np.insert(
            words.numbers, np.cumsum(words.per_text), len(words.distinct)
        )
        positions = concat_ranges(
            start_offsets(counts).take(word_idx), counts.take(word_idx)
        )
        return ids.take(positions), words.total_per_text(counts) + 1
