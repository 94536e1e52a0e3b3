"""Encode texts with a byte-level BPE tokenizer, tokenizing each distinct word only once."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tapweave.llm.batches import to_list_array, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_BYTES = 8 * 1024 * 1024
WORDS_PER_CALL = 16_384
WORDS_PER_TEXT = 256
# Latin and Cyrillic letters, which the byte-level regex keeps together in any Unicode version.
PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u021f\u0400-\u0481]+$"


class TextEncoder:
    """A caching tokenizer that is loaded on the driver and serialized to the executors.

    A byte-level tokenizer never merges a visible character with the whitespace after it, a letter
    with a punctuation mark, or a single newline with the next line. Texts are split at these
    boundaries and token ids are cached per word. The result is identical to tokenizing the whole
    text, at a fraction of the cost.
    """

    def __init__(self, path: str | None = None):
        """Load the tokenizer from `path`, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = file.read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        consumes_spaces = any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or consumes_spaces
        ):
            raise ValueError(f"{file} is not a plain byte-level tokenizer")
        # The vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self.token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        # Added tokens are matched before pre-tokenization, so never split inside one.
        reserved_chars = set("".join(token.content for token in added_tokens.values()))
        split_chars = set(punctuation) - {"_"} - reserved_chars
        self._is_mark = np.array([chr(byte) in split_chars for byte in range(256)])
        self._cuts_lines = "\n" not in reserved_chars
        self._separator = _find_separator_byte(tokenizer, reserved_chars)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = self._is_safe_cut(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = _to_string_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(input_indices) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._tokenize(new_words.slice(start, WORDS_PER_CALL))
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices[:-1])

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words. Plain words skip the pre-tokenizer regex, which costs as much as BPE."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        if self._separator is None or not is_plain.any():
            return self._split_and_merge(words)
        ids = [
            self._split_and_merge(words.filter(~is_plain)),
            self._merge(words.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(is_plain.argsort(stable=True).argsort())

    def _split_and_merge(self, words: pa.Array) -> pa.ListArray:
        """Tokenize with the regex, concatenating words at safe boundaries to halve the cost."""
        data, word_offsets = utf8_bytes(words)
        is_text_boundary = ~self._is_safe_cut(data)[word_offsets]
        is_text_boundary[::WORDS_PER_TEXT] = True
        ids = self._run(
            _to_string_array(data, word_offsets[is_text_boundary]), use_regex=True
        )
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), word_offsets),
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Tokenize plain words without the regex, terminating each with the separator byte."""
        data, word_offsets = utf8_bytes(words)
        data = np.insert(data, word_offsets[1:], self._separator)
        text_starts = (word_offsets[:-1] + np.arange(len(words)))[::WORDS_PER_TEXT]
        ids = self._run(
            _to_string_array(data, np.append(text_starts, len(data))), use_regex=False
        )
        word_ends = np.flatnonzero(ids == ids[-1])
        return to_list_array(
            np.delete(ids, word_ends), np.append(0, word_ends - np.arange(len(words)))
        )

    def _run(self, texts: pa.Array, use_regex: bool) -> np.ndarray:
        pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=use_regex
        )
        self._tokenizer.pre_tokenizer = pre_tokenizer
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _is_safe_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, of boundaries no BPE merge crosses.

        See the class docstring for the three kinds of boundary. Visible characters here are
        printable ASCII and U+00C0 to U+07FF, and letters are ASCII only.
        """
        is_ascii = (data > 0x20) & (data < 0x7F)
        after_visible = is_ascii[1:-1] | ((data[:-2] >= 0xC3) & (data[:-2] <= 0xDF))
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[2:-1] = after_visible & (data[2:] == 0x20)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        word_ends = np.flatnonzero(is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) + 1
        is_safe[word_ends] = self._is_mark[data[word_ends]]
        if self._cuts_lines:
            is_line_end = after_visible & (data[2:] == 0x0A)
            is_safe[2:-1] |= is_line_end
            is_safe[3:-1] |= is_line_end[:-1] & is_ascii[3:]
        return is_safe


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _find_separator_byte(tokenizer: Tokenizer, reserved_chars: set[str]) -> int | None:
    """Return a control byte that never merges and can safely delimit words, or None."""
    model = tokenizer.model
    if not isinstance(model, models.BPE):
        return None
    if (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    unmerged_tokens = vocabulary.keys() - set(
        "".join(token for token in vocabulary if len(token) > 1)
    )
    # The vocabulary maps control bytes to characters starting at U+0100.
    candidates = (byte for byte in range(0x20) if chr(0x100 + byte) in unmerged_tokens)
    return next((byte for byte in candidates if chr(byte) not in reserved_chars), None)
