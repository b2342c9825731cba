"""Directory listings and marker files on any Spark-compatible storage. Does not handle table data."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tillstone.functions.paths import literal_pattern

# By default, a file stream skips files over a week older than the latest one it has seen, and
# processes the whole backlog in one micro-batch, so an interruption would lose all progress.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(1024**4)}


class HadoopFileSystem:
    """Metadata operations through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, target = self._resolve(path)
        return fs.exists(target)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        fs, target = self._resolve(directory)
        if not fs.exists(target):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(target))

    def data_names(self, directory: str) -> list[str]:
        """Return :meth:`names`, excluding marker files and hidden files."""
        return [
            name for name in self.names(directory) if not name.startswith(("_", "."))
        ]

    def count_entries(self, directory: str) -> int:
        """Recursively count files and subdirectories under ``directory``, excluding hidden ones."""
        total, pattern = 0, literal_pattern(directory)
        while True:
            fs, glob_path = self._resolve(pattern := f"{pattern}/[^_.]*")
            if not (num_matches := len(fs.globStatus(glob_path) or ())):
                return total
            total += num_matches

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        fs, target = self._resolve(directory)
        return fs.getContentSummary(target).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as shown in Spark's file listings."""
        return self._resolve(path)[1].toString()

    def uri(self, path: str) -> str:
        """Return the absolute path as a URI, as shown in the ``_metadata`` column of a file scan."""
        return self._path(self.qualified(path)).toUri().toString()

    def make_folder(self, path: str) -> None:
        fs, target = self._resolve(path)
        fs.mkdirs(target)

    def create(self, path: str, content: str | bytes = "") -> None:
        """Atomically create a small file containing ``content``. Fail if it already exists."""
        fs, target = self._resolve(path)
        if fs.exists(target):
            raise FileExistsError(path)
        staging_path = (
            self._path(target.getParent(), f".{uuid4().hex}") if content else target
        )
        stream = fs.create(staging_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if content and not fs.rename(staging_path, target):
            raise OSError(f"Could not create {path}")

    def read(self, path: str) -> str:
        """Read a small file as text."""
        fs, target = self._resolve(path)
        stream = fs.open(target)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move(self, path: str, new_path: str) -> None:
        fs, source = self._resolve(path)
        if not fs.rename(source, self._resolve(new_path)[1]):
            raise OSError(f"Could not move {path} to {new_path}")

    def remove(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by the caller."""
        fs, target = self._resolve(scratch_dir)
        fs.delete(target, True)

    def remove_on_exit(self, scratch_dir: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        fs, target = self._resolve(scratch_dir)
        fs.deleteOnExit(target)

    def _resolve(self, path: str) -> tuple:
        target = self._path(path)
        fs = target.getFileSystem(self._settings)
        return fs, fs.makeQualified(target)
