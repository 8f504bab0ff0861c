"""Small metadata operations on any Spark-readable file system, via the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove_folder(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created."""
        self._file_system.delete(self._hadoop_path, True)

    def names_inside(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        return [entry.getPath().getName() for entry in entries]

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
