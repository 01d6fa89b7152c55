"""File utilities built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._resolve(name))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the files and directories matching a glob, in path order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, or None, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory; the destination must not already exist."""
        if self.exists(new_name) or not self._system.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(
                f"Could not move {self.path(name)} to {self.path(new_name)}"
            )

    def remove(self, name: str = "") -> None:
        self._system.delete(self._resolve(name), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._resolve(pattern)) or ()

    def _resolve(self, name: str):
        return self._path_class(self.path(name))
