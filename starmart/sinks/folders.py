"""Hadoop FileSystem operations that DataFrame readers and writers do not expose."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self / subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if len(paths) == 0:
            return []
        # Fetch all paths in a single Py4J call, formatted as "{parent/a,parent/b}".
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._hadoop_path(self / name))

    def make_empty_file(self, name: str) -> None:
        self._files.create(self._hadoop_path(self / name), False).close()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._hadoop_path(self / name), True)
