"""Helpers for running vectorized code in Spark tasks on batches of bounded byte size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import filesystem
from starcast.llm.arrays import MEGABYTE, runs, text_slices, to_string_array, whole
from starcast.scratch import create_scratch_dir

SUM_PARTITIONS = 256
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * MEGABYTE

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors through the shared directory, once per application.

    Also cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit, because several copies of
    each batch are held in memory while it is transferred to a worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    if context in _prepared_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'code')}/starcast-{uuid.uuid4().hex}.zip"
        filesystem.write_small_file(spark, path, archive.getvalue())
        context.addPyFile(path)
    _prepared_contexts.add(context)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    slice_bytes: int = MEGABYTE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of complete texts, treating nulls as empty strings.

    ``func`` is broadcast along with any model bound to it, so the model size must not depend on the corpus size.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(column: pa.Array) -> pa.Array:
        texts = to_string_array(column)
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[rows])
                for rows in text_slices(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], dict[str, pa.Array]],
    added_schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_schema``. Unlike a UDF, this yields each slice once computed."""
    prepare_workers(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    passthrough_schema = df.drop("text").schema
    names = passthrough_schema.names

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = to_string_array(batch["text"])
            for rows in text_slices(texts, slice_bytes):
                yield pa.record_batch(
                    {name: batch[name][rows] for name in names}
                    | broadcast_func.value(texts[rows])
                )

    return df.mapInArrow(apply, f"{passthrough_schema.toDDL()}, {added_schema}")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_over_texts(
    docs: DataFrame,
    count_func: Callable[[pa.StringArray], np.ndarray],
    length: int,
    slice_bytes: int = MEGABYTE,
) -> np.ndarray:
    """Sum an integer vector of fixed ``length`` over all texts. Each task shuffles only its partial sum, in chunks."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for texts in (to_string_array(batch["text"]) for batch in batches):
            for rows in text_slices(texts, slice_bytes):
                total += count_func(texts[rows])
        if total.any():
            yield pa.record_batch(
                {
                    "part": np.arange(SUM_PARTITIONS),
                    "sums": np.array_split(total, SUM_PARTITIONS),
                }
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"part": [key[0].as_py()], "sums": [total]})

    schema = "part long, sums array<long>"
    parts = (
        map_batches(docs.select("text"), sum_partition, schema)
        .groupBy("part")
        .applyInArrow(merge_sums, schema)
    )
    sums = whole(parts.toArrow().sort_by("part")["sums"]).flatten().to_numpy()
    return sums if len(sums) else np.zeros(length, np.int64)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of a partition sorted by the integer ``key``, avoiding a JVM round trip per small group."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(*runs(keys)):
            if buffer and keys[start] != current_key:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})
