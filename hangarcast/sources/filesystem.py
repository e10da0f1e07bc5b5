"""Small-file I/O, listing and move operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._at(path))

    def glob(self, pattern: str) -> list[str]:
        matches = [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._at(pattern)) or ()
        ]
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file, raising `FileExistsError` if it already exists."""
        temp_path = self._at(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._at(path)):
            raise FileExistsError(f"another job wrote {self.root}/{path} first")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. A missing `source` is ignored, so the move is safe to retry."""
        if self.exists(source):
            self._hadoop.mkdirs(self._at(target).getParent())
            if not self._hadoop.rename(
                self._at(source), self._at(target)
            ) and self.exists(source):
                raise OSError(f"can't move {source} to {target} in {self.root}")

    def move_contents(self, source: str, target: str) -> None:
        """Move the non-hidden contents of `source` into `target`, recursively merging common subdirectories."""
        for path in self.glob(f"{source}/[^_.]*"):
            target_path = f"{target}/{path.rpartition('/')[2]}"
            (self.move_contents if self.exists(target_path) else self.move)(
                path, target_path
            )

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Only use this on paths the current job named and created."""
        self._hadoop.delete(self._at(path), True)

    def _at(self, path: str):
        return self._hadoop_path(f"{self.root}/{path}")
