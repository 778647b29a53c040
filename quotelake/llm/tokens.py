"""Batch encoding of texts to token ids with a pretrained tokenizer."""

import os
from collections.abc import Callable, Sequence
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# Byte class lookup. 0xC2 and 0xE1-0xE3 are the UTF-8 lead bytes of all non-ASCII whitespace.
_LETTER, _MARK, _OTHER, _MAYBE_SPACE = range(4)
_BYTE_CLASSES = bytes(
    (
        _MAYBE_SPACE
        if byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3)
        else (_OTHER if byte > 0x7F else _LETTER if chr(byte).isalpha() else _MARK)
    )
    for byte in range(256)
)
# Latin, Greek and Cyrillic letters with an optional leading space. ByteLevel never splits these.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Byte-level vocabularies map unprintable bytes to consecutive code points starting at U+0100.
_BYTE_CHARACTERS = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
_SEPARATOR = "\0".translate(_BYTE_CHARACTERS)
_WORDS_PER_RUN = 48
_TEXTS_PER_CALL = 128


class TextEncoder:
    """Batch encoder that returns the same ids as the tokenizer, without adding special tokens.

    A byte-level tokenizer never merges across the space or newline before a word, or between a
    letter and a digit or punctuation. For such tokenizers, each distinct word in a batch is
    encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")

        separator_is_safe = [token for token in vocabulary if _SEPARATOR in token] == [
            _SEPARATOR
        ]
        self._by_word = separator_is_safe and _is_plain_byte_level(tokenizer)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and per-text offsets."""
        by_word_mask = np.full(len(texts), self._by_word)
        if added_tokens := self._tokenizer.get_added_tokens_decoder().values():
            pattern = "|".join(rf"\Q{token.content}\E" for token in added_tokens)
            by_word_mask &= ~np.asarray(
                pc.match_substring_regex(texts.view(pa.string()), pattern)
            )
        ids, offsets = flatten_bytes(
            _apply_by_mask(texts, by_word_mask, self._word_by_word, self._whole)
        )
        return ids.view(self.id_type), offsets // self.id_type.itemsize

    def _whole(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return split_bytes(
            *self._encode_each(self._tokenizer, texts.cast(pa.string()).to_pylist())
        )

    def _word_by_word(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        is_plain = pc.match_substring_regex(
            words.dictionary.cast(pa.string()), _PLAIN_WORD
        )
        encoded = _apply_by_mask(
            words.dictionary, np.asarray(is_plain), self._merge, self._whole
        )
        id_bytes, word_offsets = flatten_bytes(encoded.take(words.indices))
        return split_bytes(id_bytes, word_offsets[boundaries.searchsorted(offsets)])

    def _merge(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words that need no pre-tokenization, in NUL-delimited chunks."""
        data, offsets = flatten_bytes(words)
        joined = np.insert(data, offsets[1:], 0).tobytes().decode("latin-1")
        joined = joined.translate(
            {byte: byte for byte in range(256)} | _BYTE_CHARACTERS
        )
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_RUN].tolist()
        chunks = [joined[start:end] for start, end in zip(starts, [*starts[1:], None])]
        ids, _ = self._encode_each(Tokenizer(self._tokenizer.model), chunks)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return split_bytes(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(
        self, tokenizer: Tokenizer, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self.id_type)], [0]
        for batch in batched(texts, _TEXTS_PER_CALL):
            batch_ids = [
                enc.ids
                for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.id_type))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), np.cumsum(lengths)


def _apply_by_mask(
    values: pa.Array, mask: np.ndarray, true_fn: Callable, false_fn: Callable
) -> pa.Array:
    """Apply ``true_fn`` where ``mask`` is true and ``false_fn`` elsewhere, preserving order."""
    if mask.all():
        return true_fn(values)
    results = pa.concat_arrays(
        [false_fn(values.filter(~mask)), true_fn(values.filter(mask))]
    )
    return results.take(
        np.where(mask, mask.cumsum() + (~mask).sum(), (~mask).cumsum()) - 1
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that leave the token ids unchanged, including the text boundaries."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (classes[1:] != _MAYBE_SPACE)
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
    is_boundary[2:-1] |= (
        (classes[:-2] <= _MARK)
        & (data[1:-1] == ord("\n"))
        & (classes[2:] != _MAYBE_SPACE)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether this is standard byte-level BPE, which encodes words independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
    )


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null values, and their offsets."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``items`` between consecutive ``offsets``."""
    offsets = (offsets * items.itemsize).astype(np.int32, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
