"""Small-file I/O and directory metadata for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the session's Hadoop FileSystem API for non-DataFrame I/O."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def uri(self, location: str) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        file_system, path = self._resolve(location)
        return file_system.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at `location`."""
        file_system, path = self._resolve(location)
        return file_system.exists(path)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, path = self._resolve(location)
        return file_system.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        file_system, path = self._resolve(location)
        if not file_system.exists(path):
            return ""
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write a small UTF-8 file in a single call."""
        self.write_bytes(location, text.encode("utf-8"))

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a small binary file in a single call."""
        file_system, path = self._resolve(location)
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, location: str, text: str) -> None:
        """Atomically replace a small file via rename, so a crash cannot leave it partially written."""
        file_system, path = self._resolve(location)
        hadoop = self._jvm.org.apache.hadoop.fs
        if (
            self._settings.get(
                f"fs.AbstractFileSystem.{file_system.getUri().getScheme()}.impl"
            )
            is None
        ):
            # Object stores may not support rename with overwrite, but their writes are already atomic.
            self.write_text(location, text)
            return
        self.write_text(f"{location}.new", text)
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), self._settings
        )
        context.rename(path.suffix(".new"), path, options)

    def move_files(self, source: str, target: str, suffix: str) -> None:
        """Recursively move files ending in `suffix` from `source` to `target`, preserving relative paths."""
        file_system, source_dir = self._resolve(source)
        file_iterator = file_system.listFiles(source_dir, True)
        files = []
        while file_iterator.hasNext():
            files.append(file_iterator.next().getPath())
        for file in (file for file in files if file.getName().endswith(suffix)):
            target_path = self._path_class(
                target + file.toString().removeprefix(self.uri(source))
            )
            if not (
                file_system.mkdirs(target_path.getParent())
                and file_system.rename(file, target_path)
            ):
                raise OSError(f"cannot move {file} to {target_path}")

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._settings), path
