"""File utilities for any file system Spark is configured to use: HDFS, an object store or local disk."""

from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Name prefixes of the entries that Spark's file writers create in an output directory.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging", "__magic")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file by writing a temporary file and renaming it, so readers never see a partial write."""
    directory, name = path.rsplit("/", 1)
    fs, temp_path = get_fs_and_path(spark, f"{directory}/.{name}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than Spark output, to guard against overwriting a mistyped path."""
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not replaced, because {unexpected_names[0]} is not the output of an earlier run"
        )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when a file under `paths` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]


def total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at `uris`, as listed by `DataFrame.inputFiles`."""
    resolved_paths = (get_fs_and_path(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
