"""File utilities built on the Hadoop FileSystem API to support local, HDFS and cloud storage paths."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._hadoop("Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def require(self, description: str) -> None:
        """Raise FileNotFoundError if the path is missing, using `description` in the error message."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.uri}")

    def require_absent(self, description: str) -> None:
        """Raise FileExistsError if the path exists, using `description` in the error message."""
        if self.exists():
            raise FileExistsError(f"{description} already exists: {self.uri}")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if there is no match."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def starts_with(self, prefixes: tuple[bytes, ...]) -> bool:
        """Return whether the file starts with any of `prefixes`, reading only the leading bytes."""
        stream = self._system.open(self._path)
        try:
            return stream.readNBytes(max(map(len, prefixes))).startswith(prefixes)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file; fail if it exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a new file; fail if it exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or overwrite the file by renaming a staged copy."""
        with self.workplace() as staging_dir:
            (staging_dir / "draft").create_text(text)
            (staging_dir / "draft").rename_over(self)

    def rename_to(self, target: "Location") -> None:
        """Rename the file or directory to `target`; fail if the target exists."""
        target.require_absent("Target")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def rename_over(self, target: "Location") -> None:
        """Rename the file to `target`, overwriting the target if it exists."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), self._system.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def create_folder_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_folder()
        self.remove_at_exit()

    def remove_at_exit(self) -> None:
        """Mark the path for deletion on exit. Use only for paths this application has just created."""
        self._system.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a new directory that is deleted when the context exits."""
        self._create_folder()
        try:
            yield self
        finally:
            self._system.delete(self._path, True)

    def workplace(self) -> AbstractContextManager["Location"]:
        """Return a hidden sibling `temporary_folder` for staging output before renaming it to this path."""
        return Location(
            self._spark, f"{self._path.getParent()}/_pending-{uuid4().hex}"
        ).temporary_folder()

    @contextmanager
    def staged(self) -> Iterator["Location"]:
        """Yield a hidden staging path that is renamed to this path only if the block succeeds."""
        with self.workplace() as staging_dir:
            yield staging_dir / "draft"
            (staging_dir / "draft").rename_to(self)

    def _create_folder(self) -> None:
        self.require_absent("Temporary folder")
        self._system.mkdirs(self._path)

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")
