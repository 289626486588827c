"""Directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @classmethod
    def around(cls, spark: SparkSession, path: str) -> tuple["Folder", str]:
        """Return the parent directory and base name of ``path``."""
        entry = cls(spark, path)
        qualified_path = entry._files.makeQualified(entry._path)
        return (
            cls(spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths as a single string, since each call into the JVM is slow.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def holds(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        stream = self._files.create(self._path.suffix(f"/{staging_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this for temporary entries the caller created."""
        self._files.delete(self._path.suffix(f"/{name}"), True)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        source = self._path.suffix(f"/{old_name}")
        target = self._path.suffix(f"/{new_name}")
        if self.holds(new_name) or not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")
