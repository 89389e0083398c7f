"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    MEGABYTE,
    lengths_to_segment_ids,
    reduce_segments,
    to_string_array,
)
from starcast.llm.host_runs import HostGroups, RunCounts, find_frequent_runs
from starcast.llm.html_blocks import Block, ContentSignal
from starcast.llm.page_streams import (
    PARSED_PAGE_SCHEMA,
    TokenStream,
    decode_blocks,
    parse_pages,
)
from starcast.llm.skew import bundle_duplicates, hash_partition_id, estimate_row_bytes
from starcast.llm.suffix_array import covering, max_pages_per_token
from starcast.llm.tasks import map_texts
from starcast.scratch import Scratch, materialize

# Hosts are hash-partitioned, so extra tasks reduce the chance that several full groups land in the same task.
TASKS_PER_FULL_GROUP = 2

_TEXT_SCHEMA = "page_id long, url string, text string"
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class ExtractionSettings:
    """Boilerplate thresholds. A block is covered if most of its tokens are in shared runs of ``min_run`` or more tokens.

    It is *repeated* if those runs appear on ``repeated_share`` of the host's distinct pages (minimum two), and
    *template* if they appear on ``template_share`` of them (minimum ``min_template_pages``). If ``use_markup``
    is false, blocks are classified by repetition alone.
    """

    min_run: int = 6
    repeated_share: float = 0.02
    template_share: float = 0.8
    min_template_pages: int = 5
    use_markup: bool = True
    group_bytes: int = 4 * MEGABYTE


def extract_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, with blocks joined by newlines.

    The token streams of a host's distinct pages are concatenated, and a suffix array finds the runs shared between
    pages. Repeated blocks are dropped and unique ones kept. Repetition cannot distinguish a one-off advert from the
    article, or a duplicated article from a template, so markup is also used: blocks marked as navigation, adverts,
    comments and the like are dropped, and blocks marked as an article are kept, except for the host's template.

    A host larger than ``group_bytes`` is split into groups of about that size, even if its rows have null ids or are
    all identical. Runs are still counted across all of its pages, so splitting does not affect the output.

    Null html yields empty text, and pages without a parseable host are treated as one host. Duplicate rows each get
    their text but count as one page. Extra columns are ignored, and empty input gives empty output.
    """
    whole_hosts, split_hosts = _group_pages_by_host(pages, settings.group_bytes)

    def extract_group(rows: pa.Table, run_counts: RunCounts | None) -> pa.Table:
        bundles = rows.select(["page_id", "url"]).append_column(
            "text", pa.array(_extract_group_texts(rows, settings, run_counts))
        )
        return bundles.take(lengths_to_segment_ids(rows["n_rows"].to_numpy()))

    texts = whole_hosts.each(lambda rows: extract_group(rows, None), _TEXT_SCHEMA)
    if not split_hosts.n_tasks:
        return texts
    frequent_runs = find_frequent_runs(
        split_hosts,
        settings.min_run,
        min(settings.repeated_share, settings.template_share),
    )
    return texts.union(
        split_hosts.each_with(
            frequent_runs,
            lambda rows, group_runs: extract_group(rows, RunCounts.of(group_runs)),
            _TEXT_SCHEMA,
        )
    )


def extract_main_texts(htmls: list[str], settings: ExtractionSettings) -> list[str]:
    """Extract the main text from each page of a single small host."""
    return _extract_group_texts(
        pa.table(parse_pages(pa.array(htmls, pa.string()))), settings, None
    )


def _group_pages_by_host(
    pages: DataFrame, group_bytes: int
) -> tuple[HostGroups, HostGroups]:
    """Return the hosts that fit in one group and those that must be split. Task counts scale with data size."""
    host = F.coalesce(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.col("html").alias("text"),
        host.alias("host"),
    )
    fill_ratio = F.sum(estimate_row_bytes()) / group_bytes
    tasks_per_host = F.col("fill") * TASKS_PER_FULL_GROUP
    with Scratch() as scratch:
        hosts, n_tasks = scratch.materialize_and_measure(
            pages_with_host.groupBy("host").agg(fill_ratio.alias("fill")),
            whole=F.ceil(F.sum(F.when(F.col("fill") <= 1, tasks_per_host))),
            split=F.ceil(F.sum(F.when(F.col("fill") > 1, tasks_per_host))),
        )
        large_hosts = materialize(
            hosts.filter("fill > 1").select("host", F.ceil("fill").alias("n_groups"))
        )

    bundles = bundle_duplicates(pages_with_host, "page_id", group_bytes)
    small_host_pages = map_texts(
        bundles.join(large_hosts, "host", "left_anti"), parse_pages, PARSED_PAGE_SCHEMA
    ).withColumn("group", F.lit(0))
    large_host_pages = map_texts(
        bundles.join(large_hosts, "host"), parse_pages, PARSED_PAGE_SCHEMA
    ).withColumns(
        {
            "group": hash_partition_id(
                F.col("n_groups"), "page_id", "url", "lines", "bundle"
            ),
            "digest": F.when(F.col("lines") != "", F.xxhash64("lines")),
        }
    )
    return HostGroups(small_host_pages, n_tasks["whole"] or 1), HostGroups(
        large_host_pages, n_tasks["split"] or 0
    )


def _extract_group_texts(
    rows: pa.Table, settings: ExtractionSettings, run_counts: RunCounts | None
) -> list[str]:
    """Extract main texts from a group's parsed pages. Without host-wide ``run_counts``, the group is the whole host."""
    encoded_pages = to_string_array(rows["lines"]).dictionary_encode()
    stream = TokenStream.of(encoded_pages.dictionary)
    page_frequencies, n_host_pages = _compute_page_frequencies(
        stream, settings.min_run, run_counts
    )

    def flag_covered_blocks(min_pages: int, min_share: float) -> list[bool]:
        is_shared = (
            page_frequencies >= max(min_pages, min_share * n_host_pages)
        ).astype(np.int32)
        return (
            2 * reduce_segments(np.add, is_shared, stream.block_offsets)
            > np.diff(stream.block_offsets)
        ).tolist()

    repeated_mask = flag_covered_blocks(2, settings.repeated_share)
    template_mask = flag_covered_blocks(
        settings.min_template_pages, settings.template_share
    )
    page_block_offsets = np.searchsorted(stream.block_offsets, stream.page_offsets)
    lines = encoded_pages.dictionary.to_pylist()

    def extract_page_text(page_index: int, marks: bytes) -> str:
        page_slice = slice(
            page_block_offsets[page_index], page_block_offsets[page_index + 1]
        )
        return "\n".join(
            _remove_boilerplate(
                decode_blocks(lines[page_index], marks),
                repeated_mask[page_slice],
                template_mask[page_slice],
                settings.use_markup,
            )
        )

    return list(
        map(
            extract_page_text,
            encoded_pages.indices.to_pylist(),
            rows["marks"].to_pylist(),
        )
    )


def _compute_page_frequencies(
    stream: TokenStream, min_run: int, run_counts: RunCounts | None
) -> tuple[np.ndarray, int]:
    """Return the number of distinct pages sharing a run that covers each token, and the host's distinct page count."""
    if run_counts is None:
        return max_pages_per_token(
            stream.tokens, stream.page_lengths, min_run
        ), np.count_nonzero(stream.page_lengths)
    pages_per_run = np.ones(len(stream.tokens), np.int64)
    positions, run_indices = run_counts.find(stream, min_run)
    pages_per_run[positions] = run_counts.n_pages[run_indices]
    return covering(pages_per_run, min_run), run_counts.host_pages


def _remove_boilerplate(
    blocks: list[Block],
    repeated_mask: list[bool],
    template_mask: list[bool],
    use_markup: bool,
) -> list[str]:
    if not use_markup:
        return [
            block.text
            for block, is_repeated in zip(blocks, repeated_mask)
            if not is_repeated
        ]
    strongest_signal = max(
        (block.claim for block in blocks), default=ContentSignal.NONE
    )
    if strongest_signal <= ContentSignal.NONE:
        unique_blocks = [
            block
            for block, is_repeated in zip(blocks, repeated_mask)
            if not is_repeated
        ]
        return [
            block.text
            for block in unique_blocks
            if block.claim == ContentSignal.NONE and not block.mostly_links
        ]
    article = [
        (block.text, is_template)
        for block, is_template in zip(blocks, template_mask)
        if block.claim == strongest_signal
    ]
    # If most of an article is flagged as template, the host has republished it many times, so keep all of it.
    is_republished = 2 * sum(
        len(text) for text, is_template in article if is_template
    ) > sum(len(text) for text, _ in article)
    return [text for text, is_template in article if is_republished or not is_template]
