"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class MetadataFileSystem:
    """Reads and writes small metadata files on any file system that Spark can access."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in the directory matching a glob, or None."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        sorted_statuses = fs.globStatus(hadoop_path)
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if sorted_statuses
            else None
        )

    def subfolders(self, directory: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, failing if that path exists.

        Simultaneous writers are detected only where a rename rejects an existing target, as on
        HDFS. Local disks and most object stores let both succeed.
        """
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path.getParent()):
            fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(staging_path), hadoop_path
        ):
            raise FileExistsError(f"another writer has already published {path}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically."""
        staging_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def parquet_columns(self, path: str) -> list[str]:
        """Read an unpartitioned table's column names from one Parquet footer.

        Returns an empty list for any other layout. This takes a few milliseconds, whereas schema
        inference starts a Spark job.
        """
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                return self._footer_columns(status)
        return []

    def _footer_columns(self, status) -> list[str]:
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        options = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions").builder(
            self._settings
        )
        reader = reader_cls.open(
            input_file_cls.fromStatus(status, self._settings), options.build()
        )
        try:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields()
            ]
        finally:
            reader.close()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
