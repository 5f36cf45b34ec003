"""File and folder utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the file system for `path`, such as `hdfs` or `s3a`."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly in `folder` that match a glob, or `[]` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. This is atomic on file systems with real directories."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


class ManagedFolders:
    """Track the folders a writer created in this run and restrict deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def note(self, folder: str) -> None:
        """Track a folder that the writer has just created."""
        self._made.add(folder)

    def remove(self, folder: str, subfolder: str | None = None) -> bool:
        """Delete a tracked folder or one of its subfolders. Return False if it is not tracked."""
        if folder not in self._made:
            return False
        if not subfolder:
            self._made.remove(folder)
        fs, hadoop_path = _get_fs_and_path(self._spark, f"{folder}/{subfolder or ''}")
        return fs.delete(hadoop_path, True)
