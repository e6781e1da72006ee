"""File system helpers for the cluster's shared storage and for versioned output directories.

Instead of being overwritten, output is written to numbered versions (``v1``, ``v2``, ...) under its
path. Readers use the latest complete version, so a run that fails partway leaves the previous
output in place, and readers still using an older version are unaffected.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session may leave it unset,
    in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="dewline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, path: str | None) -> str:
    """Return the user-specified output path, or a unique path under the shared directory."""
    return (
        path.rstrip("/")
        if path
        else f"{get_shared_dir(spark)}/dewline/{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared directory for intermediate results, deleted when the application exits."""
    scratch_dir = resolve_output_dir(spark, None)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with a file system scheme and an absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text``, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest complete version of ``path``, if there is one."""
    version_dirs = (
        f"{path}/v{version}"
        for version in sorted(_list_version_numbers(spark, path))[::-1]
    )
    return next(
        (d for d in version_dirs if path_exists(spark, f"{d}/{COMPLETE_MARKER}")), None
    )


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest complete version of ``path``, or ``path`` itself if it is unversioned."""
    return get_latest_version_path(spark, path) or path


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version's directory and mark it complete if the block exits without error."""
    version_dir = f"{path}/v{max(_list_version_numbers(spark, path), default=0) + 1}"
    yield version_dir
    fs, marker_path = _get_fs_and_path(spark, f"{version_dir}/{COMPLETE_MARKER}")
    fs.createNewFile(marker_path)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    suffixes = (
        match.rpartition("/v")[2] for match in glob_paths(spark, f"{path}/v*[0-9]")
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
