"""Vectorized pre-tokenization of text batches. BPE merges never cross pre-token boundaries."""

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from starcast.llm.arrays import (
    get_string_buffers,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

# Split pattern and normalizers for tokenizers with an end-of-word suffix, and the contraction suffixes after "'".
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]

UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
# Latin, Cyrillic and common punctuation normalize identically in every Unicode version. Match everything else.
_VERSION_DEPENDENT = re.compile(r"[^\x00-\u024f\u0400-\u045f\u2010-\u2027]")


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``t`` consists of ``distinct[i]`` for each ``i`` in ``places[offsets[t]:offsets[t + 1]]``.
    """

    distinct: pa.BinaryArray
    places: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer supporting two common schemes. Special tokens are never split.

    If ``words`` is true, text is NFC-normalized and lowercased, whitespace is dropped and digits are split
    individually. Otherwise, every byte is preserved and a space is attached to the following pre-token.
    """

    words: bool
    specials: tuple[str, ...]

    @classmethod
    def from_config(cls, config: dict) -> "Splitter":
        """Build a splitter from a parsed tokenizer file. Raise ``ValueError`` if its scheme is unsupported."""
        added = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        *leading, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        word_split = {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        scheme = (config["normalizer"], leading, last.get("use_regex"))
        is_word_scheme = scheme == (
            {"type": "Sequence", "normalizers": WORD_NORMALIZERS},
            [word_split],
            False,
        )
        byte_level = last.get("type") == "ByteLevel" and not last["add_prefix_space"]
        literal = not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if not (
            byte_level and literal and (is_word_scheme or scheme == (None, [], True))
        ):
            raise ValueError(
                "The tokenizer's normalizer, pre-tokenizer or added tokens are not supported."
            )
        return cls(
            is_word_scheme,
            tuple(sorted((token["content"] for token in added), key=len, reverse=True)),
        )

    def split(self, texts: pa.StringArray) -> Pretokens:
        segments, text_offsets = self._segments(texts)
        data, boundaries = get_string_buffers(segments)
        classes = _byte_classes(data)
        is_start = self._starts(data, classes, boundaries)
        special_indices = np.flatnonzero(
            concat_ranges(np.zeros(len(texts), np.int64), np.diff(text_offsets)) % 2
        )
        is_start[
            concat_ranges(
                boundaries[special_indices] + 1,
                np.diff(boundaries)[special_indices] - 1,
            )
        ] = False

        offsets = np.flatnonzero(is_start)
        encoded = to_binary_array(data, offsets).dictionary_encode()
        offsets = offsets[:-1]
        indices = encoded.indices.to_numpy()
        if self.words:
            non_whitespace = classes[offsets] != SPACE
            offsets = offsets[non_whitespace]
            indices = indices[non_whitespace]
        return Pretokens(
            encoded.dictionary,
            indices,
            np.searchsorted(offsets, boundaries[text_offsets]),
        )

    def _segments(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return alternating segments of normalized text and special tokens, and each text's offset into them."""
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        segments, counts = [], []
        for text in texts.to_pylist():
            parts = special_pattern.split(text)
            if self.words:
                parts[::2] = map(_compose_and_lower, parts[::2])
            segments += parts
            counts.append(len(parts))
        return pa.array(segments, pa.string()), lengths_to_offsets(
            np.array(counts, np.int64)
        )

    def _starts(
        self, data: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with a trailing sentinel for the end of the data."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        if self.words:
            is_start[:-1] |= (classes == NUMBER) & ~_is_continuation_byte(data)
        else:
            # Split the last character off a whitespace run. If it is an ASCII space, attach it to the next pre-token.
            is_last_whitespace = (
                (classes[:-1] == SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
            )
            is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
            is_start[1:-1] &= ~is_prefix_space
            is_start[:-2] |= is_prefix_space
            other_whitespace = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
            for _ in range(2):
                other_whitespace -= _is_continuation_byte(data[other_whitespace])
            is_start[other_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def _compose_and_lower(text: str) -> str:
    if _VERSION_DEPENDENT.search(text):
        return normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str(text)
    return text.lower()


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of UTF-8 text."""
    table = _character_classes(np.arange(256)).tobytes()
    classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[non_ascii] = _character_classes(code_points)[
        np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
    ]
    return classes


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    """Classify code points. Cache misses use the ``tokenizers`` regex engine so results match its Unicode version."""
    cache, removers = _class_table()
    for code_point in np.unique(code_points[cache[code_points] == UNKNOWN]):
        matching = (
            kind
            for kind, remover in removers.items()
            if not remover.pre_tokenize_str(chr(code_point))
        )
        cache[code_point] = next(matching, OTHER)
    return cache[code_points]


@functools.cache
def _class_table() -> tuple[np.ndarray, dict]:
    removers = {
        kind: pre_tokenizers.Split(Regex(pattern), "removed")
        for kind, pattern in _CLASS_PATTERNS.items()
    }
    return np.full(0x110000, UNKNOWN, np.uint8), removers
