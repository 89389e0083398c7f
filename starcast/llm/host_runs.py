"""Host-level page counts for token runs, for hosts whose pages are split across groups.

A run that appears on a given share of a host's pages may be rare in some groups. However, the groups where it falls
below half that share account for less than half of its pages, so the remaining groups are enough to detect it. Each
group therefore uses a suffix array to generate candidates at half the share. Candidates whose summed counts reach half
the share of the host are then counted in every group. Regardless of host size, the number of candidates is bounded by
the number of runs in ``2 / share`` average pages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starcast.llm.arrays import count_terms, to_string_array
from starcast.llm.page_streams import TokenStream
from starcast.llm.skew import (
    repartition_by_index,
    explode_partition_ids,
    hash_partition_id,
)
from starcast.llm.suffix_array import count_pages_per_run

# Every page contains the empty run, so its count is the number of distinct pages.
EMPTY_RUN = 0

_HOST_COLUMNS = ("host", "n_groups")
_COUNTS_SCHEMA = "host string, n_groups long, host_pages long, run long, n_pages long"


@dataclass(frozen=True)
class HostGroups:
    """Parsed ``pages``, each with its ``host``, the host's ``n_groups`` and its ``group`` index.

    All passes over the groups run in one query and reuse the same shuffle, so each page is parsed and shuffled once.
    """

    pages: DataFrame
    n_tasks: int

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._grouped(self.pages).applyInArrow(func, schema)

    def each_with(
        self,
        notes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the pages with ``notes`` and apply ``func`` to each group that has pages."""

        def apply_if_nonempty(pages: pa.Table, group_notes: pa.Table) -> pa.Table:
            return func(pages, group_notes) if len(pages) else pa.table({})

        return (
            self._grouped(self.pages)
            .cogroup(self._grouped(notes))
            .applyInArrow(apply_if_nonempty, schema)
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by host and group, assigning each host's groups to consecutive partitions."""
        task = (
            (hash_partition_id(self.n_tasks, "host") + F.col("group")) % self.n_tasks
        ).cast("int")
        return repartition_by_index(
            df.withColumn("task", task), "task", self.n_tasks
        ).groupBy("task", "host", "group")


@dataclass(frozen=True)
class RunCounts:
    """Host-level page counts for a set of runs, as replicated to each group."""

    runs: pd.Index
    n_pages: np.ndarray

    @classmethod
    def of(cls, notes: pa.Table) -> "RunCounts":
        counts = notes.select(["run", "n_pages"]).drop_null()
        return cls(pd.Index(counts["run"].to_numpy()), counts["n_pages"].to_numpy())

    @property
    def host_pages(self) -> int:
        return int(self.n_pages[self.runs == EMPTY_RUN].sum())

    def find(self, stream: TokenStream, min_run: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match in the stream and its index in ``runs``."""
        positions, hashes = stream.hashed_runs(min_run)
        run_indices = self.runs.get_indexer(hashes)
        return positions[run_indices >= 0], run_indices[run_indices >= 0]


def find_frequent_runs(groups: HostGroups, min_run: int, share: float) -> DataFrame:
    """Return, per group, every ``run`` on at least ``share`` of the host's distinct pages, with its ``n_pages``."""
    group_digests = groups.each(
        _distinct_pages, "host string, n_groups long, group long, digest long"
    )
    # Duplicates of a page can span many groups, so only the lowest-numbered group counts it.
    page_owners = group_digests.groupBy(*_HOST_COLUMNS, "digest").agg(
        F.min("group").alias("group")
    )
    totals = page_owners.groupBy(*_HOST_COLUMNS).agg(F.count("group").alias("n_pages"))

    def aggregate_counts(
        prior_counts: DataFrame, count: Callable, min_share: float
    ) -> DataFrame:
        notes = page_owners.unionByName(
            _replicate_to_groups(prior_counts), allowMissingColumns=True
        )
        counts = groups.each_with(
            notes, partial(_count_in_group, count), _COUNTS_SCHEMA
        )
        sums = counts.groupBy(*_HOST_COLUMNS, "host_pages", "run").agg(
            F.sum("n_pages").alias("n_pages")
        )
        return sums.where(F.col("n_pages") >= min_share * F.col("host_pages")).drop(
            "host_pages"
        )

    candidates = aggregate_counts(
        totals.withColumn("run", F.lit(EMPTY_RUN)),
        partial(_find_candidate_runs, min_run, share / 2),
        share / 2,
    )
    return _replicate_to_groups(
        aggregate_counts(candidates, partial(_count_candidate_runs, min_run), share)
    )


def _replicate_to_groups(counts: DataFrame) -> DataFrame:
    return counts.withColumn("group", explode_partition_ids(F.col("n_groups")))


def _distinct_pages(pages: pa.Table) -> pa.Table:
    columns = [*_HOST_COLUMNS, "group", "digest"]
    return (
        pages.select(columns)
        .drop_null()
        .group_by(columns, use_threads=False)
        .aggregate([])
    )


def _count_in_group(count: Callable, pages: pa.Table, notes: pa.Table) -> pa.Table:
    """Apply ``count`` to the distinct pages owned by this group."""
    valid_pages = pages.select(["digest", "lines"]).drop_null()
    owned_rows = np.intersect1d(
        valid_pages["digest"], notes["digest"].drop_null(), return_indices=True
    )[1]
    prior_counts = RunCounts.of(notes)
    hashes, n_pages = count(
        TokenStream.of(to_string_array(valid_pages["lines"].take(owned_rows))),
        prior_counts,
    )
    host_values = {name: pages[name][0] for name in _HOST_COLUMNS} | {
        "host_pages": prior_counts.host_pages
    }
    counts = {
        "run": np.append(hashes, EMPTY_RUN),
        "n_pages": np.append(n_pages, len(owned_rows)),
    }
    return pa.table(
        {name: pa.repeat(value, len(hashes) + 1) for name, value in host_values.items()}
        | counts
    )


def _find_candidate_runs(
    min_run: int, share: float, stream: TokenStream, _: RunCounts
) -> tuple[np.ndarray, np.ndarray]:
    positions, hashes = stream.hashed_runs(min_run)
    n_pages = count_pages_per_run(stream.tokens, stream.page_lengths, min_run)[
        positions
    ]
    is_frequent = n_pages >= share * len(stream.page_lengths)
    unique_hashes, first_indices = np.unique(hashes[is_frequent], return_index=True)
    return unique_hashes, n_pages[is_frequent][first_indices]


def _count_candidate_runs(
    min_run: int, stream: TokenStream, proposed: RunCounts
) -> tuple[np.ndarray, np.ndarray]:
    positions, run_indices = proposed.find(stream, min_run)
    distinct_page_runs = count_terms(
        np.searchsorted(stream.page_offsets, positions, "right"),
        run_indices,
        term_bits=32,
    )[1]
    matched_indices, n_pages = np.unique(distinct_page_runs, return_counts=True)
    return proposed.runs.to_numpy()[matched_indices], n_pages
