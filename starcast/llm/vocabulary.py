"""Array-backed byte-level BPE vocabulary for encoding and decoding batches of texts."""

import functools
import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import get_string_buffers
from starcast.llm.merges import Merges
from starcast.llm.pretokens import Splitter

# Tokenizer files map these bytes to the same code point, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in _BYTE_TO_UNICODE.items()
}


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer.

    ``inner_ids`` and ``final_ids`` map a byte to its token id inside and at the end of a pre-token, respectively.
    ``words`` holds the entries that could form a complete pre-token. ``printed`` maps each token id to its decoded
    bytes, which are joined with ``separator``.
    """

    splitter: Splitter
    merges: Merges
    inner_ids: np.ndarray
    final_ids: np.ndarray
    special_ids: np.ndarray
    words: pa.BinaryArray
    printed: pa.BinaryArray
    separator: bytes

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, applying merges once per distinct pre-token in the batch."""
        pretokens = self.splitter.split(texts)
        ids = self.encode_pretokens(pretokens.distinct).take(pretokens.places)
        # Arrow's memory pool would otherwise retain freed hash tables and buffers, several times the input size.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)

    def encode_pretokens(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        special_index = pc.index_in(
            pretokens, pa.array(self.splitter.specials, pa.binary())
        )
        data, offsets = get_string_buffers(
            pc.if_else(special_index.is_valid(), b"\0", pretokens)
        )
        symbols = self.inner_ids[data]
        ends = offsets[1:] - 1
        symbols[ends] = self.final_ids[data[ends]]
        symbols[ends[np.flatnonzero(special_index.is_valid())]] = self.special_ids[
            special_index.drop_null().to_numpy()
        ]
        ids, id_offsets = self.merges.apply(symbols, offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        skipped = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self.printed)))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets = (offsets - np.searchsorted(skipped, offsets)).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets, self.printed.take(np.delete(flat_ids, skipped))
        )
        joined = pc.binary_join(tokens, pa.scalar(self.separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Only the driver needs the file, since tasks receive the arrays."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    splitter = Splitter.from_config(config)
    suffix = model.get("end_of_word_suffix") or ""
    vocab = model["vocab"]
    special_vocab = {token["content"]: token["id"] for token in config["added_tokens"]}

    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = Merges(
        pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], dtype=np.int64
        ),
        np.array([vocab[left + right] for left, right in pairs], np.int32),
    )
    id_to_bytes = {
        token_id: _token_to_bytes(token) if decoder else token.encode()
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_vocab.items()
    }
    words = [
        _token_to_bytes(token.removesuffix(suffix))
        for token in vocab
        if token.endswith(suffix) and token != suffix
    ]
    return Vocabulary(
        splitter,
        merges,
        inner_ids=np.array(
            [vocab[_BYTE_TO_UNICODE[byte]] for byte in range(256)], np.int32
        ),
        final_ids=np.array(
            [vocab[_BYTE_TO_UNICODE[byte] + suffix] for byte in range(256)], np.int32
        ),
        special_ids=np.array(
            [special_vocab[token] for token in splitter.specials], np.int32
        ),
        words=pa.array(words, pa.binary()),
        printed=pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))], pa.binary()
        ),
        separator=b"" if decoder else b" ",
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
