"""Encode parsed pages as two compact columns, and as a single stream of hashed tokens."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import get_string_buffers, hash_spans, mix64, concat_ranges
from starcast.llm.html_blocks import Block, ContentSignal, parse_blocks

PARSED_PAGE_SCHEMA = "lines string, marks binary"


def parse_pages(htmls: pa.StringArray) -> dict[str, pa.Array]:
    """Parse pages into blocks, each encoded as a line (tag and text) and a byte (content signal and link flag)."""
    pages = [parse_blocks(html) for html in htmls.to_pylist()]
    lines = [
        "".join(f"<{block.tag}> {block.text}\n" for block in page) for page in pages
    ]
    block_flags = [
        bytes(2 * block.claim + block.mostly_links for block in page) for page in pages
    ]
    return {
        "lines": pa.array(lines, pa.string()),
        "marks": pa.array(block_flags, pa.binary()),
    }


def decode_blocks(lines: str, block_flags: bytes) -> list[Block]:
    """Decode the blocks of one parsed page from its ``lines`` and ``marks`` columns."""
    tag_text_pairs = (line.split(" ", 1) for line in lines.split("\n"))
    return [
        Block(tag[1:-1], text, ContentSignal(flags // 2), bool(flags % 2))
        for flags, (tag, text) in zip(block_flags, tag_text_pairs)
    ]


@dataclass(frozen=True)
class TokenStream:
    """The concatenated word tokens of several pages, with block and page start offsets.

    Block tags also count as tokens, so that a series of short menu entries forms a long run.
    """

    tokens: np.ndarray
    block_offsets: np.ndarray
    page_offsets: np.ndarray

    @classmethod
    def of(cls, lines: pa.StringArray) -> "TokenStream":
        data, byte_offsets = get_string_buffers(lines)
        ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        starts = np.append(0, ends + 1)[:-1]
        tokens = (hash_spans(data, starts, ends - starts) >> 1).view(np.int64)
        block_ends = np.flatnonzero(data[ends] == ord("\n")) + 1
        return cls(
            tokens, np.append(0, block_ends), np.searchsorted(ends, byte_offsets)
        )

    @property
    def page_lengths(self) -> np.ndarray:
        return np.diff(self.page_offsets)

    def hashed_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each ``length``-token run within a page. Hashes are stable across streams."""
        positions = concat_ranges(
            self.page_offsets[:-1], np.maximum(self.page_lengths - length + 1, 0)
        )
        hashes = np.zeros(max(len(self.tokens) - length + 1, 0), np.uint64)
        for shift in range(length):
            hashes = mix64(
                hashes ^ self.tokens[shift : shift + len(hashes)].view(np.uint64)
            )
        return positions, hashes[positions].view(np.int64)
