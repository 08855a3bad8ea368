"""Inspect and move paths on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of a path's file system, such as 'file' or 's3a', even if the path omits it."""
    return _resolve(spark, path)[0].getUri().getScheme()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    return (
        sorted(entry.getPath().toString() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within one file system. Raise ``FileExistsError`` if the target exists."""
    (fs, source), (_, destination) = _resolve(spark, path), _resolve(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"could not move {path} to {target}")


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
