"""Path and commit marker utilities for the session's configured Hadoop file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
# Writer options that stop Hadoop from adding a hidden checksum file per file on a mounted disk.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def list_folder_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """List the numeric suffixes of entries named ``<prefix><N>`` in ``root``, ascending."""
    names = entries(spark, root)
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, which must not exist yet."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary folder. Use only on folders the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as fully written. Creating an empty marker file is atomic on any store."""
    write_text(spark, f"{folder}/{COMMIT_MARKER}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")
