"""File operations for any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def glob(self, pattern: str) -> list[str]:
        fs, path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def size(self, folder: str) -> int:
        fs, path = self._resolve(folder)
        return fs.getContentSummary(path).getLength()

    def read_text(self, file_path: str) -> str:
        fs, path = self._resolve(file_path)
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, file_path: str, text: str) -> None:
        self.create(file_path, text.encode())

    def create(self, file_path: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial file."""
        folder, name = file_path.rsplit("/", 1)
        temp_path = f"{folder}/_{name}.{uuid4().hex}.draft"
        fs, path = self._resolve(temp_path)
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, file_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        fs, path = self._resolve(target)
        if fs.exists(path) or not fs.rename(self._resolve(source)[1], path):
            raise OSError(f"could not move {source} to {target}")

    def create_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        fs, path = self._resolve(folder)
        if fs.exists(path):
            raise FileExistsError(folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_temporary_folder(self, folder: str) -> None:
        """Immediately delete a folder created by ``create_temporary_folder``. Other paths are ignored."""
        fs, path = self._resolve(folder)
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def _resolve(self, location: str):
        path = self._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self._settings), path
