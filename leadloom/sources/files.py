"""Helpers for small metadata files on any Hadoop-compatible file system. Table data always goes through Spark."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that every process resolves it to the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return {entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)}


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain a `_SUCCESS` marker from a completed write."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def _get_codec(spark: SparkSession, hadoop_path):
    factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    return factory.getCodec(hadoop_path)


def splittable_bytes(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 for a compressed file, which is treated as unsplittable."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        0
        if _get_codec(spark, hadoop_path)
        else file_system.getFileStatus(hadoop_path).getLen()
    )


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it if its extension indicates a codec."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = _get_codec(spark, hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file and rename it to `path`, so that readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)
