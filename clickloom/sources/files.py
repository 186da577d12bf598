"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def is_local(spark: SparkSession, path: str) -> bool:
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def list_folder_numbers(
    spark: SparkSession, path: str, partition_key: str
) -> list[int]:
    """Return N for each ``partition_key=N`` folder directly under a path, in ascending order."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    parts = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(int(value) for key, _, value in parts if key == partition_key)


class ManagedFolder:
    """A new folder created and owned by this run. The library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark = spark
        self.path = path

    def move_to(self, path: str) -> None:
        rename(self._spark, self.path, path)
        self.path = path

    def remove_on_exit(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
