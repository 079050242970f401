"""Manage small marker and commit files on any file system that Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder given as a path or URI, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.uri).getFileSystem(self._configuration)
        self._own_children: set[str] = set()

    def child(self, name: str) -> str:
        """Return the URI of a child entry."""
        return f"{self.uri}/{name}"

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks the folder itself if ``name`` is omitted."""
        return self._system.exists(self._path(name))

    def holds(self, uri: str) -> bool:
        """Return whether ``uri`` is this folder or a path under it."""
        return self._qualified(uri).startswith(self._qualified(self.uri))

    def mounted_path(self) -> str | None:
        """Return the folder's local file system path, or None for other storage schemes."""
        uri = self._system.makeQualified(self._new_path(self.uri)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        entries = self._system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def mean_file_bytes(self, name: str) -> float:
        """Return the mean file size in bytes under a subfolder, including nested files."""
        summary = self._system.getContentSummary(self._path(name))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str = "") -> None:
        """Create a text file atomically. Fails if it already exists."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._put_in_place(temp_path, name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Run ``write_fn`` on a temporary folder, then rename it so partial output stays hidden."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        write_fn(self.child(temp_name))
        self._put_in_place(self._path(temp_name), name)

    def new_child(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it so :meth:`discard` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own_children.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._own_children:
            self._system.delete(self._path(name), True)
            self._own_children.remove(name)

    def _put_in_place(self, temp_path, name: str) -> None:
        target_path = self._path(name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))
        self._own_children.add(name)

    def _qualified(self, uri: str) -> str:
        path = self._new_path(uri)
        qualified = path.getFileSystem(self._configuration).makeQualified(path)
        return qualified.toString().rstrip("/") + "/"

    def _path(self, name: str):
        return self._new_path(self.child(name))


def require_no_path_overlap(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise ValueError if overwriting any output path would delete the input."""
    for folder in output_paths:
        if Folder(spark, folder).holds(input_path):
            raise ValueError(f"the input {input_path} lies inside the output {folder}")
