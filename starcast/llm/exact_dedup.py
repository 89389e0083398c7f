"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are equal if they are identical after lower-casing A to Z, and null text is treated as empty. A text whose
digest is not in its bucket's filter is new and needs no comparison. A filter hit is only a candidate match and is
verified by comparing the full texts, so false positives and digest collisions can never merge different texts.
"""

import json
import math
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import filesystem
from starcast.llm.cuckoo import CuckooFilter
from starcast.llm.skew import prepare_id_lookup, hash_partition_id, with_group_totals
from starcast.llm.tasks import prepare_workers
from starcast.scratch import Scratch, materialize, materialize_and_measure
from starcast.session import create_empty_df, get_shuffle_partitions

# A task holds one bucket in memory. Above this many rows per bucket, the index is rebuilt with half-full buckets.
MAX_BUCKET_ROWS = 500_000

# Each bucket row stores its filter, its live keys with the salt each was first inserted under, and its filter hits.
_BUCKET = {
    "bucket": "bigint",
    "slots": "binary",
    "keys": "array<bigint>",
    "salts": "array<bigint>",
    "hits": "array<struct<key bigint, salt bigint>>",
}
_MEMBER = {
    "doc_id": "bigint",
    "text_sha256": "string",
    "key": "bigint",
    "salt": "bigint",
}
_TABLES = {
    "buckets": _BUCKET,
    "members": _MEMBER,
    "contents": {"doc_id": "bigint", "content": "string"},
}


@dataclass(frozen=True)
class DigestIndex:
    """An index of live documents, with their digests in ``members`` and their original texts in ``contents``.

    ``key`` is a 64-bit hash of a text's digest. ``salt``, a hash of the id, spreads duplicates of one text across
    tasks. Every update returns a new index and leaves this one usable. Rows with a null id are ignored.
    """

    n_buckets: int
    n_salts: int
    n_rows: int
    buckets: DataFrame
    members: DataFrame
    contents: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index with no fixed capacity. Its filters grow in size and number as needed."""
        n_salts = get_shuffle_partitions(spark)
        tables = [create_empty_df(spark, schema) for schema in _TABLES.values()]
        return cls(n_salts, n_salts, 0, *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        layout = json.loads(filesystem.read_small_file(spark, f"{folder}/layout.json"))
        tables = {
            name: spark.read.parquet(f"{folder}/{name}").select(*schema)
            for name, schema in _TABLES.items()
        }
        return cls(**layout, **tables)

    def save(self, folder: str) -> None:
        """Write the index, including texts, to a new folder. It cannot be loaded until the write completes."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        layout = json.dumps(
            {
                "n_buckets": self.n_buckets,
                "n_salts": self.n_salts,
                "n_rows": self.n_rows,
            }
        )
        filesystem.create_small_file(
            self.buckets.sparkSession, f"{folder}/layout.json", layout
        )

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Add documents. Until the index is saved, their texts are read from ``docs``, which must not change."""
        contents = _select_contents(docs)
        new_members, metrics = materialize_and_measure(
            self._digested(contents).select(*_MEMBER), n_rows=F.count("*")
        )
        n_rows = self.n_rows + metrics["n_rows"]
        members = self.members.unionByName(new_members)
        updated_index = replace(
            self,
            n_rows=n_rows,
            members=members,
            contents=self.contents.unionByName(contents),
        )
        if n_rows <= self.n_buckets * MAX_BUCKET_ROWS:
            return updated_index._with_keys_of(new_members)
        resized_index = replace(
            updated_index,
            n_buckets=math.ceil(2 * n_rows / MAX_BUCKET_ROWS),
            buckets=self.buckets.limit(0),
        )
        return resized_index._with_keys_of(members)

    def delete(self, ids: DataFrame) -> "DigestIndex":
        """Delete documents by ``doc_id``. A digest is removed from its filter once no document references it."""
        ids = materialize(ids.select("doc_id").distinct())
        members, metrics = materialize_and_measure(
            self.members.join(ids, "doc_id", "left_anti"), n_rows=F.count("*")
        )
        affected_keys = (
            self.members.join(ids, "doc_id", "left_semi").select("key").distinct()
        )
        orphaned_keys = affected_keys.join(
            members.select("key").distinct(), "key", "left_anti"
        )
        buckets = materialize(self._with_buckets(orphaned_keys, _delete, _BUCKET))
        contents = self.contents.join(ids, "doc_id", "left_anti")
        return replace(
            self,
            n_rows=metrics["n_rows"],
            buckets=buckets,
            members=members,
            contents=contents,
        )

    def known(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each document whose text is already indexed, without modifying the index.

        Stored texts are shuffled only if they match a filter hit.
        """
        query_docs = self._digested(_select_contents(docs))
        probes = query_docs.select("key", "salt").distinct()
        hits = materialize(
            self._with_buckets(
                probes, _probe, {"key": "bigint", "salt": "bigint"}, ["slots"]
            )
        )
        candidates = self._digested(
            self.contents.join(
                self._ids_behind(hits.select("key")), "doc_id", "left_semi"
            )
        )
        stored_texts = candidates.select("key", "content").distinct().join(hits, "key")
        return query_docs.join(
            stored_texts, ["key", "salt", "content"], "left_semi"
        ).select("doc_id")

    def groups(self) -> DataFrame:
        """Return each live row's ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` in rows,
        ``kept`` flag and ``text_sha256``. Duplicate rows of a document are each counted and get the same result.
        """
        candidate_ids = self._ids_behind(self.buckets.select(F.inline("hits")))
        singletons = self.members.join(candidate_ids, "doc_id", "left_anti")
        verified = with_group_totals(
            materialize(
                self._digested(self.contents.join(candidate_ids, "doc_id", "left_semi"))
            ),
            ["key", "content"],
            "salt",
            keep_id=(F.max, F.col("doc_id")),
            group_size=(F.sum, F.lit(1)),
        )
        unique = singletons.withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        rows = verified.drop("content").unionByName(unique)
        is_kept = F.col("doc_id") == F.col("keep_id")
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def _ids_behind(self, hits: DataFrame) -> DataFrame:
        """Return the ids of members that match a filter hit, so that only their texts need to be rehashed."""
        return prepare_id_lookup(
            self.members.join(hits, hits.columns, "left_semi")
            .select("doc_id")
            .distinct(),
            Scratch(),
        )

    def _digested(self, contents: DataFrame) -> DataFrame:
        hashed = contents.withColumn("content", _normalize_text("content")).withColumn(
            "text_sha256", F.sha2("content", 256)
        )
        return hashed.withColumns(
            {
                "key": digest_key("text_sha256"),
                "salt": hash_partition_id(self.n_salts, "doc_id"),
            }
        )

    def _with_keys_of(self, members: DataFrame) -> "DigestIndex":
        key_counts = members.groupBy("key", "salt").agg(F.count("*").alias("n_rows"))
        return replace(
            self, buckets=materialize(self._with_buckets(key_counts, _insert, _BUCKET))
        )

    def _with_buckets(
        self, df: DataFrame, func, result: dict[str, str], stored=tuple(_BUCKET)[1:]
    ) -> DataFrame:
        """Cogroup by bucket and call ``func`` with the bucket id, its ``stored`` columns and its rows of ``df``."""
        prepare_workers(df.sparkSession)
        rows_by_bucket = df.withColumn(
            "bucket", hash_partition_id(self.n_buckets, "key")
        ).groupBy("bucket")
        buckets = self.buckets.select("bucket", *stored).groupBy("bucket")
        return buckets.cogroup(rows_by_bucket).applyInArrow(
            func, ", ".join(map(" ".join, result.items()))
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``DigestIndex.groups`` for ``docs`` alone. Extra columns are ignored; empty input gives empty output."""
    return DigestIndex.empty(docs.sparkSession).insert(docs).groups()


def digest_key(digest: str) -> Column:
    return F.xxhash64(digest)


def _select_contents(docs: DataFrame) -> DataFrame:
    contents = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("content")
    )
    return contents.filter(F.col("doc_id").isNotNull())


def _normalize_text(column: str) -> Column:
    """Lower-case A to Z. Decoding as Latin-1 preserves all other bytes, including invalid UTF-8.

    This runs in the JVM because a task that streams full texts to a Python worker and back can stall.
    """
    text = F.col(column)
    latin1_text = F.decode(text.cast("binary"), "ISO-8859-1")
    translated = F.encode(
        F.translate(latin1_text, ascii_uppercase, ascii_lowercase), "ISO-8859-1"
    ).cast("string")
    is_ascii = F.octet_length(latin1_text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


class _Bucket:
    """Mutable in-memory state of a bucket row within a task."""

    def __init__(self, stored: pa.Table):
        row = stored.to_pylist()[0] if len(stored) else {}
        self.filter = CuckooFilter(row.get("slots", b""), row.get("keys", ()))
        self.salts = row.get("salts", [])
        self.hits = {(hit["key"], hit["salt"]) for hit in row.get("hits", ())}

    def add(self, key: int, salt: int) -> None:
        self.filter.add(key)
        self.salts.append(salt)

    def to_table(self, number: pa.Scalar) -> pa.Table:
        long_list_type = pa.list_(pa.int64())
        hit_type = pa.struct({"key": pa.int64(), "salt": pa.int64()})
        list_columns = [
            pa.array([list(self.filter.keys)], long_list_type),
            pa.array([self.salts], long_list_type),
        ]
        hits = pa.array([sorted(self.hits)], pa.list_(hit_type))
        return pa.table(
            [[number.as_py()], [self.filter.slots.tobytes()], *list_columns, hits],
            list(_BUCKET),
        )


def _insert(
    number: tuple[pa.Scalar, ...], stored: pa.Table, arrivals: pa.Table
) -> pa.Table:
    bucket, hits = _Bucket(stored), []
    for key, salt, n_rows in sorted(
        zip(*(arrivals[name].to_numpy().tolist() for name in ("key", "salt", "n_rows")))
    ):
        is_new = key not in bucket.filter
        if is_new:
            bucket.add(key, salt)
        if n_rows > is_new:
            hits.append((key, salt))

    # A hit also applies to the rows that first inserted its key. If none did, it is a false positive, so add the key.
    candidates = dict(hits)
    first_salts = {
        key: salt
        for key, salt in zip(bucket.filter.keys, bucket.salts)
        if key in candidates
    }
    for key in sorted(candidates.keys() - first_salts.keys()):
        bucket.add(key, candidates[key])
    bucket.hits.update(hits, first_salts.items())
    return bucket.to_table(*number)


def _delete(
    number: tuple[pa.Scalar, ...], stored: pa.Table, leaving: pa.Table
) -> pa.Table:
    bucket = _Bucket(stored)
    keys_to_remove = set(leaving["key"].to_pylist())
    bucket.salts = [
        salt
        for key, salt in zip(bucket.filter.keys, bucket.salts)
        if key not in keys_to_remove
    ]
    bucket.hits = {
        (key, salt) for key, salt in bucket.hits if key not in keys_to_remove
    }
    bucket.filter.remove(keys_to_remove)
    return bucket.to_table(*number)


def _probe(stored: pa.Table, probes: pa.Table) -> pa.Table:
    cuckoo_filter = _Bucket(stored).filter
    return probes.select(["key", "salt"]).filter(
        np.array([key in cuckoo_filter for key in probes["key"].to_pylist()], bool)
    )
