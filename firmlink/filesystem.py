"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def find(self, name_glob: str) -> list[str]:
        """Return the URIs of entries whose name matches `name_glob`.

        Searches the files matched by this path or glob and, recursively, all entries below it.
        """
        hadoop, level_glob, matches = self._hadoop, self._path, []
        if parent := level_glob.getParent():
            pattern = hadoop.Path(parent, name_glob)
            path_filter = hadoop.GlobFilter(level_glob.getName())
            matches += [
                entry
                for entry in self._fs.globStatus(pattern, path_filter)
                if entry.isFile()
            ]
        while self._fs.globStatus(level_glob):
            matches += self._fs.globStatus(hadoop.Path(level_glob, name_glob))
            level_glob = hadoop.Path(level_glob, "*")
        return [entry.getPath().toUri().toString() for entry in matches]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_unless_taken(self, target: "Location") -> bool:
        return not target.exists() and self._fs.rename(self._path, target._path)

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion on JVM exit. No-op if it exists."""
        if not self.exists():
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete recursively. Use only for intermediate tables written by this process."""
        self._fs.delete(self._path, True)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, without collecting the paths into Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # inputFiles() includes an empty URI authority (file:///), while the scan omits it (file:/).
    path = F.regexp_replace("value", "^([^/]*):///", "$1:/").alias("path")
    return DataFrame(paths_ds.toDF(), spark).select(path)
