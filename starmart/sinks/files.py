"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def get_path_stats(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return the file count, size in bytes and modification time of a file or directory."""
    file_system, path = _resolve_path(spark, location)
    summary = file_system.getContentSummary(path)
    modification_time = file_system.getFileStatus(path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modification_time


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    file_system, path = _resolve_path(spark, location)
    temp_path = _write_temp_file(file_system, path, content)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was created by another writer")


def update_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically overwrite a small text file, so that readers never see a partial write."""
    file_system, path = _resolve_path(spark, location)
    temp_path = _write_temp_file(file_system, path, text.encode())
    # The local file system overwrites on rename; others need the explicit OVERWRITE option.
    if not file_system.rename(temp_path, path):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, path, rename_options)


def _write_temp_file(file_system, path, content: bytes):
    temp_path = path.getParent().suffix(f"/_{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return temp_path


class ManagedDirectory:
    """A uniquely named directory owned by this run. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        file_system, path = _resolve_path(self._spark, self.location)
        file_system.delete(path, True)
