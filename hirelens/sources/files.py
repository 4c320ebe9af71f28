"""File operations using the Hadoop FileSystem API, so paths resolve as they do in Spark's readers and writers."""

from collections.abc import Callable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority of its file system."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in ``folder``, skipping those Spark treats as hidden. Return ``[]`` if it is missing."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file."""

    def write(temp_path: str) -> None:
        file_system, hadoop_path = _resolve(spark, temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    publish(spark, path, write)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a hidden sibling of ``path``, then rename it into place. Fail if ``path`` already exists."""
    file_system, target = _resolve(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    temp_path = f"{target.getParent().toString()}/_draft-{uuid4().hex}"
    write(temp_path)
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not already exist."""
    file_system, hadoop_path = _resolve(spark, destination)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path):
        raise FileExistsError(destination)
    if not file_system.rename(_resolve(spark, path)[1], hadoop_path):
        raise OSError(f"could not rename {path} to {destination}")


class TemporaryFolder:
    """A uniquely named temporary folder in ``parent``, deleted by :meth:`remove` or on application exit.

    This is the only place the library deletes files, so it can only remove folders that it created.
    """

    def __init__(
        self, spark: SparkSession, parent: str, label: str = "hirelens"
    ) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._file_system, self._resolved = _resolve(spark, self.path)
        if not self._file_system.mkdirs(self._resolved):
            raise OSError(f"could not create {self.path}")
        self._file_system.deleteOnExit(self._resolved)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._resolved, True)
        self._file_system.cancelDeleteOnExit(self._resolved)
