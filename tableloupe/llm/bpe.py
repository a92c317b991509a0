"""Batch-encode texts with the ``tokenizers`` library, tokenizing each distinct word once."""

import json
import os
import re
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tableloupe.llm.arrays import Texts
from tableloupe.llm.word_index import WordIndex

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_BATCH = 1 << 14
_END_MARKER = b"\xff"

# An optional space followed by ASCII and Latin-1 letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)
# Byte-level BPE maps printable bytes to their Latin-1 characters and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class WordEncoder:
    """Caching encoder that matches whole-text tokenization without special tokens and appends ``end_id`` per text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Disable tokenizer parallelism, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(json.loads(tokenizer_json))
        self._known = WordIndex().extended(pa.array([_END_MARKER], pa.large_binary()))
        self._ids = pa.array([array("I", [end_id]).tobytes()], pa.large_binary())

    def encode(self, text_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        texts = Texts.of(text_array, after=_END_MARKER)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._splits_words:
            is_boundary[1:-2] = _word_start_mask(texts.data)
        is_boundary[texts.offsets] = is_boundary[texts.offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        words = texts.cut(boundaries).dictionary_encode()
        ids = Texts.of(self._packed_ids(words.dictionary).take(words.indices))
        return (
            ids.data.view(np.uint32),
            np.diff(ids.offsets.take(np.searchsorted(boundaries, texts.offsets))) // 4,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes. New words are cached until the cache is full."""
        pa.default_memory_pool().release_unused()
        indices = self._known.find(words)
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._ids) + np.arange(len(uncached))
        chunks = (
            uncached[i : i + _WORDS_PER_BATCH].to_numpy(False)
            for i in range(0, len(uncached), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._tokenized(chunk), pa.large_binary())
                    for chunk in chunks
                ),
            ]
        )
        if ids.nbytes + uncached.nbytes + self._known.words.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._ids = self._known.extended(uncached), ids
        return ids.take(indices)

    def _tokenized(self, words: np.ndarray) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        packed_ids = []
        for word in words:
            if self._splits_words and _PLAIN_WORD_PATTERN.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, "strict", _BYTE_TO_CHAR)[0]
                    )
                ]
            else:
                ids = self._tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            packed_ids.append(array("I", ids).tobytes())
        return packed_ids


def _splits_words(tokenizer_config: dict) -> bool:
    """Return whether this is plain byte-level BPE, which splits at every position marked by ``_word_start_mask``."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    added_tokens = tokenizer_config.get("added_tokens") or []
    return (
        not tokenizer_config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"]) for token in added_tokens
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:-1]`` of the bytes that the tokenizer is guaranteed to split before.

    Splits occur before a space adjacent to a printable character, after an isolated newline, and after a run of
    letters. Only ASCII is considered. A ``|`` after a letter is skipped because it may belong to a special token.
    """
    is_printable = (data > ord(" ")) & (data < 127)
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    byte = data[1:-1]
    is_isolated_newline = (byte == ord("\n")) & is_printable[:-2] & is_printable[2:]
    is_start = (byte == ord(" ")) & (is_printable[:-2] | is_printable[2:])
    is_start[1:] |= is_isolated_newline[:-1]
    return is_start | is_letter[:-2] & ~is_letter[1:-1] & (byte < 127) & (
        byte != ord("|")
    )
