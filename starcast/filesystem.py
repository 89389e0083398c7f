"""Directory and small-file utilities for any Hadoop file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if there is no such directory."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files at or below a path."""
    file_system, hadoop_path = _locate(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def read_small_file(spark: SparkSession, path: str) -> str:
    return read_small_bytes(spark, path).decode()


def read_small_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create or overwrite a file."""
    staging_path = f"{_parent(spark, path)}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _locate(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    commit_file(spark, staging_path, path)


def create_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Like ``write_small_file``, but raise ``FileExistsError`` if the file already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    write_small_file(spark, path, content)


def commit_file(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_system, target = _locate(spark, path)
    context = _hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(_hadoop_class(spark, "Path")(draft), target, options)


def commit_directory(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staging directory ``draft`` to ``path``. Raise ``FileExistsError`` if ``path`` exists."""
    file_system, target = _locate(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _hadoop_class(spark, "Path")(draft), target
    ):
        raise FileExistsError(path)


def sidecar_path(spark: SparkSession, path: str, suffix: str) -> str:
    """Return the path of a sidecar file next to ``path``. The underscore prefix makes Spark readers ignore it."""
    return f"{_parent(spark, path)}/_{_locate(spark, path)[1].getName()}{suffix}"


def staging_directory_for(spark: SparkSession, path: str) -> str:
    """Create a temporary directory on the same file system as ``path``, named so that Spark readers ignore it."""
    return TemporaryDirectory(spark, _parent(spark, path), "_draft").path


class TemporaryDirectory:
    """A uniquely named directory that is deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = _locate(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def release(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def _parent(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.makeQualified(hadoop_path).getParent().toString().removesuffix("/")
    )


def _locate(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
