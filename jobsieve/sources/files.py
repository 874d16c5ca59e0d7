"""Small-file I/O through the Hadoop FileSystem API, which supports every path Spark can write to."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class: JavaClass = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    @property
    def absolute_path(self) -> str:
        """The path without scheme and host."""
        return self._root.toUri().getPath()

    def create(self, name: str = ".") -> None:
        self._files.mkdirs(self._child(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(f"could not move {name} to {target.toString()}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob, fetching them from the JVM in a single call."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern))
        paths = (
            self._as_sequence(self._paths_of(matches)).mkString("\0").split("\0")
            if matches
            else []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_temporary(self, name: str) -> None:
        """Create a subdirectory that is deleted when the Spark application exits."""
        child = self._child(name)
        if self._files.exists(child):
            raise FileExistsError(child.toString())
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)
