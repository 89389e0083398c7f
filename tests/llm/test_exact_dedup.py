import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from starcast.llm import exact_dedup, queries
from starcast.llm.cuckoo import CuckooFilter
from starcast.llm.exact_dedup import DigestIndex, exact_duplicates
from starcast.llm.queries_sql import FIND_EXACT_DUPLICATES
from starcast.scratch import Scratch
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.llm.corpus import documents


def test_cuckoo_filter_has_no_false_negatives_after_resize_and_delete():
    rng = random.Random(0)
    cuckoo_filter = CuckooFilter()
    keys = [rng.getrandbits(64) - 2**63 for _ in range(60_000)]
    live = keys[:15_000]
    deleted = keys[15_000:30_000]
    absent = keys[30_000:]
    for key in live + deleted:
        cuckoo_filter.add(key)
    assert len(cuckoo_filter.slots) == 32_768
    reloaded = CuckooFilter(cuckoo_filter.slots.tobytes(), cuckoo_filter.keys)
    reloaded.remove(deleted + absent)
    assert all(key in reloaded for key in live) and list(reloaded.keys) == live
    assert sum(key in reloaded for key in deleted + absent) < 15


def test_handles_edge_case_rows(spark):
    long_text = "ab" * 500_000
    groups = [
        [(1, None), (2, "")],
        [(3, "Éa"), (9, "ÉA"), (9, "ÉA")],
        [(4, "éa")],
        [(-6, long_text), (5, long_text.upper())],
        [(7, long_text + " ")],
    ]
    expected = [
        (
            doc_id,
            group[-1][0],
            len(group),
            doc_id == group[-1][0],
            hashlib.sha256((text or "").encode().lower()).hexdigest(),
        )
        for group in groups
        for doc_id, text in group
    ]
    assert_same_rows(
        exact_duplicates(documents(spark, sum(groups, [(None, "éa")]))), expected
    )
    assert to_tuples(exact_duplicates(documents(spark, []))) == []


def test_text_is_hashed_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = Scratch.materialize

    def capture_plan(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", capture_plan)
    result_df = exact_duplicates(
        documents(
            spark, enumerate(["Plain", "plain", "ÄB İI 😀", "Äb İi 😀", "äb İi 😀"])
        )
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), enumerate([1, 1, 3, 3, 4]))
    assert plans and not re.search(
        r"(InArrow|InPandas|EvalPython).*\b(text|content)#", "\n".join(plans)
    )


def test_distinguishes_invalid_utf8_and_different_texts_with_same_id(spark):
    # Synthetic texts with intentionally invalid UTF-8.
    rows = [(1, b"A\x80"), (2, b"a\x80"), (3, b"a\x81"), (1, b"B\xc3")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    digests = [hashlib.sha256(text.lower()).hexdigest() for _, text in rows]
    result_df = exact_duplicates(docs_df).select(
        "doc_id", "keep_id", "group_size", "text_sha256"
    )
    assert_same_rows(result_df, zip([1, 2, 3, 1], [2, 2, 3, 1], [2, 2, 1, 1], digests))


def test_false_positives_and_key_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch
):
    """Force all texts onto four digest keys that also collide in the cuckoo filter."""
    monkeypatch.setattr(
        exact_dedup,
        "digest_key",
        lambda digest: F.pmod(F.xxhash64(digest), F.lit(4)) * 2**20,
    )
    docs_df = documents(spark, [(i, f"text {i % 30}") for i in range(40)])
    index = replace(DigestIndex.empty(spark), n_buckets=1).insert(docs_df)
    expected = [(i, i + 30 if i < 10 else i) for i in range(40)]
    assert_same_rows(index.groups().select("doc_id", "keep_id"), expected)
    assert len(index.buckets.first()["keys"]) == 4


def test_reloaded_index_supports_insert_and_delete(spark, tmp_path):
    initial_rows = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    DigestIndex.empty(spark).insert(documents(spark, initial_rows)).save(str(tmp_path))
    index = DigestIndex.load(spark, str(tmp_path)).insert(
        documents(spark, [(5000, "TEXT 1"), (5001, "fresh")])
    )
    index = index.delete(documents(spark, [(2, None), (2997, None), (9999, None)]))
    groups_df = (
        index.groups()
        .where("doc_id IN (0, 1, 2, 5001)")
        .select("doc_id", "keep_id", "group_size")
    )
    assert_same_rows(groups_df, [(0, 2994, 999), (1, 5000, 2), (5001, 5001, 1)])
    assert_same_rows(
        index.known(documents(spark, enumerate(["Hot", "text 2", "fresh", "never"]))),
        [(0,), (2,)],
    )
    assert index.buckets.agg(F.sum(F.size("keys"))).first()[0] == 2001


def test_index_is_rebuilt_from_live_keys_on_bucket_overflow(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BUCKET_ROWS", 40)
    rows = [(i, f"text {i % 1100}") for i in range(1200)]
    small = (
        DigestIndex.empty(spark)
        .insert(documents(spark, rows[:200]))
        .delete(documents(spark, [rows[150]]))
    )
    large = small.insert(documents(spark, rows[200:]))
    assert (small.n_buckets, small.n_rows, large.n_buckets, large.n_rows) == (
        8,
        199,
        60,
        1199,
    )
    n_keys, max_bucket_size = large.buckets.agg(
        F.sum(F.size("keys")), F.max(F.size("keys"))
    ).first()
    assert n_keys == 1099 and max_bucket_size <= 40
    expected = [(i, i + 1100 if i < 100 else i) for i in range(1200) if i != 150]
    assert_same_rows(large.groups().select("doc_id", "keep_id"), expected)


def test_matches_sql_on_sample_corpus(spark, sample_tables):
    assert_matches_sql(
        queries.find_exact_duplicates(spark, sample_tables),
        FIND_EXACT_DUPLICATES,
        sample_tables,
    )
