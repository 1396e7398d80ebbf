"""Basic file operations on any Hadoop-compatible file system that Spark is configured to access."""

from contextlib import suppress
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def absolute(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._hadoop("FileUtil").stat2Paths(self._files.listStatus(self._path))
        return [path.getName() for path in paths]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        try:
            # Unlike FileSystem.rename, FileUtil.rename refuses to overwrite the destination on all file systems.
            no_options = self._jvm.java.lang.reflect.Array.newInstance(
                self._hadoop("Options$Rename")._java_lang_class, 0
            )
            self._hadoop("FileUtil").rename(
                self._files, temp_path, self._path, no_options
            )
        except Py4JJavaError as error:
            if (
                "FileAlreadyExistsException"
                not in error.java_exception.getClass().getName()
            ):
                raise
            self._files.delete(temp_path, False)
            raise FileExistsError(self.absolute()) from error

    def move_if_there(self, destination: str) -> None:
        """Move this directory to ``destination``, which must be unused. Does nothing if it was already moved."""
        target = self._hadoop("Path")(destination)
        if self.exists():
            self._files.mkdirs(target.getParent())
            with suppress(Py4JJavaError):
                self._files.rename(self._path, target)
            if self.exists():
                raise OSError(f"Could not move {self.absolute()} to {destination}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._hadoop("Path")(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()
