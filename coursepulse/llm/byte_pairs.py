"""Batch encoding for byte-level BPE tokenizers, much faster than encoding each text separately.

These tokenizers encode each word independently, so each distinct word in a batch is encoded only
once. Rank-based merging with tiktoken is used when the tokenizer definition guarantees the same ids.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Text may be split into words immediately before these characters.
_BOUNDARY_BYTES = _SPACE, _COMMA, _DOT = b" ,."

_BYTES_PER_SCAN = 256 * 1024
_WORDS_PER_CALL = 256

# Longer chunks can overflow the stack of tiktoken's regex engine, so they use the original tokenizer.
_MAX_RANKED_CHARACTERS = 20_000


def build_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if rank-based merging is not equivalent.

    It is equivalent if the ids follow the merge order and each token's bytes merge into that token.
    """
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level_bpe(config):
        return None
    # In tokens, visible Latin-1 characters map to their own byte; other bytes use U+0100 onwards.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    remapped_bytes = dict(
        enumerate(sorted({*range(256)} - {*visible_bytes}), start=256)
    )
    merges = config["model"]["merges"]
    vocab = config["model"]["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in merges]
    tokens = [*map(chr, [*visible_bytes, *remapped_bytes]), *merged_tokens]

    model = Tokenizer.from_str(tokenizer_json).model
    if any(
        [subtoken.value for subtoken in model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if any(
        vocab[prev_token] >= vocab[next_token]
        for prev_token, next_token in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(remapped_bytes).encode("latin-1"): vocab[token]
        for token in tokens
    }


@dataclass(frozen=True)
class WordEncoder:
    """Batch encoder for a ``tokenizer`` supported by ``build_merge_ranks``.

    ``ranked`` is a tiktoken encoding with the same vocabulary.
    """

    tokenizer: Tokenizer
    ranked: Encoding
    token_bytes: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, ranks: dict[bytes, int]) -> "WordEncoder":
        """Build an encoder from a tokenizer and its merge ranks. Call once per task."""
        added_tokens = {
            token.content: id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        ids = [*ranks.values(), *added_tokens.values()]
        token_lengths = np.zeros(max(ids) + 1, np.int64)
        token_lengths[ids] = [*map(len, ranks), *map(len, added_tokens)]
        encoding = Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        return cls(tokenizer, encoding, token_lengths)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""
        words, text_offsets = _pretokenize(texts)
        ids_by_word = self._encode_words(words.dictionary)
        for start, end in pairwise(text_offsets):
            yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids by encoding words in chunks and splitting by byte offset."""
        data, byte_offsets = _get_bytes_and_offsets(words)
        can_concat = np.zeros(len(byte_offsets), bool)
        can_concat[1:-1] = _is_token_boundary(
            *(data.take(byte_offsets[1:-1] - lag, mode="clip") for lag in (2, 1, 0))
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(byte_offsets[~can_concat].tolist())
        )
        ids = np.concatenate([np.empty(0, np.uint32), *map(self._encode_run, chunks)])
        token_offsets = np.searchsorted(
            self.token_bytes[ids].cumsum(), byte_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_run(self, chunk: str) -> np.ndarray:
        if len(chunk) > _MAX_RANKED_CHARACTERS:
            return np.array(
                self.tokenizer.encode(chunk, add_special_tokens=False).ids, np.uint32
            )
        return self.ranked.encode_to_numpy(
            chunk, allowed_special="all", disallowed_special=()
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where a word's token ids never depend on adjacent words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and "merges" in model
        and not (model.get("dropout") or model.get("ignore_merges"))
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and set(_BOUNDARY_BYTES).isdisjoint(token["content"].encode())
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
    """Return all words in order, dictionary-encoded, and the word offsets that delimit each text."""
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    for start in range(2, len(data), _BYTES_PER_SCAN):
        chunk = data[start - 2 : start + _BYTES_PER_SCAN]
        is_boundary[start : start + len(chunk) - 2] |= _is_token_boundary(
            chunk[:-2], chunk[1:-1], chunk[2:]
        )
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    # Unlike Arrow's default pool, the system pool releases the hash table's memory immediately.
    encoded_words = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
    return encoded_words, np.searchsorted(word_offsets, text_offsets).tolist()


def _is_token_boundary(
    second_prev_byte: np.ndarray, prev_byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Check whether a token boundary is guaranteed between ``prev_byte`` and ``next_byte``.

    This holds for a comma or dot after an ASCII letter, and for a space after a character that
    cannot be whitespace: visible ASCII, or U+00C0 to U+07FF.
    """
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        second_prev_byte >= 0xC3
    ) & (second_prev_byte <= 0xDF)
    is_punctuation = (next_byte == _COMMA) | (next_byte == _DOT)
    return is_punctuation & after_letter | (next_byte == _SPACE) & after_visible


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
