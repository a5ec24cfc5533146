"""Helpers for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

_owned_dirs: set[str] = set()


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Return the paths matching a glob, relative to ``folder``. They are fetched from the JVM as a single string."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.globStatus(hadoop_path.suffix(f"/{pattern}"))
    if not statuses:
        return set()
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return set(
        f",{joined_paths}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[1:]
    )


def write_note(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    folder, _, name = path.rpartition("/")
    (fs, temp_path), (_, target_path) = _resolve(
        spark, f"{folder}/.{name}.draft"
    ), _resolve(spark, path)
    with closing(fs.create(temp_path)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)
    if not fs.rename(temp_path, target_path):
        raise OSError(f"{path} could not be written")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_owned_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that :func:`remove_owned_dir` may delete. Fail if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _owned_dirs.add(path)
    return path


def create_temp_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted when the application exits, unless removed earlier."""
    fs, hadoop_path = _resolve(spark, create_owned_dir(spark, path))
    fs.deleteOnExit(hadoop_path)
    return path


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory that this process created with :func:`create_owned_dir`. Ignore any other path."""
    if path in _owned_dirs:
        _owned_dirs.remove(path)
        fs, hadoop_path = _resolve(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)
