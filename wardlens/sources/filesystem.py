"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob."""
    fs, pattern = _resolve(spark, path)
    return bool(fs.globStatus(pattern))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read a file up to its first line feed, inferring any compression from its extension."""
    fs, hadoop_path = _resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    if codec is not None:
        stream = codec.createInputStream(stream)
    try:
        buffer = b""
        while b"\n" not in buffer and (
            chunk := stream.readNBytes(max(len(buffer), 1024))
        ):
            buffer += chunk
    finally:
        stream.close()
    return buffer.partition(b"\n")[0].decode(errors="replace")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def move_to_folder(spark: SparkSession, path: str, directory: str) -> None:
    """Move a file into a directory on the same file system, creating the directory if needed."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, directory)
    fs.mkdirs(target)
    if not fs.rename(source, target.suffix(f"/{source.getName()}")):
        raise OSError(f"could not move {path} into {directory}")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _resolve(spark, directory)
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
