"""Manage small control files on any Spark file system: HDFS, an object store or local disk."""

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoragePath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = path
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(self._conf)
        self._is_own = False

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds_data(self) -> bool:
        """Return whether the path is a file, or a folder with an entry not hidden from Spark."""
        if not self.exists():
            return False
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or ``None`` if the file is missing."""
        try:
            return self._fs.getFileStatus(self._path).getModificationTime() / 1000
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileNotFoundException"
            ):
                raise
            return None

    def date_files(self, mtime_ms: int) -> None:
        """Set the modification time, in epoch milliseconds, of every file in the folder."""
        for entry in self._fs.listStatus(self._path):
            self._fs.setTimes(entry.getPath(), mtime_ms, -1)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is a folder."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def make_folder(self) -> None:
        self._is_own |= not self.exists()
        self._fs.mkdirs(self._path)

    def claim(self) -> bool:
        """Create the file if it does not exist, and return whether this call created it."""
        # Hadoop's check-then-create is not atomic on the local file system.
        is_local = self._fs.getUri().getScheme() == "file"
        created = self._create_locally() if is_local else self._create()
        self._is_own |= created
        return created

    def _create_locally(self) -> bool:
        file = self._spark._jvm.java.io.File(self._fs.makeQualified(self._path).toUri())
        file.getParentFile().mkdirs()
        return file.createNewFile()

    def _create(self) -> bool:
        try:
            self._fs.create(self._path, False).close()
        except Py4JJavaError:
            if not self.exists():
                raise
            return False
        return True

    def move_to(self, target: "StoragePath") -> None:
        """Atomically rename the folder created by ``make_folder``."""
        self._require_own()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri()} to {target.uri()}")

    def touch(self) -> None:
        """Create an empty file, overwriting any existing one."""
        self._fs.create(self._path, True).close()

    def read_json(self) -> Any:
        """Parse the file as JSON, or return ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Replace the file atomically so that readers never see a partial write."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        # A local rename overwrites an existing file; HDFS requires the OVERWRITE option.
        if not self._fs.rename(temp_path, self._path):
            rename_enum = self._hadoop("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(temp_path, self._path, options)

    def discard(self) -> None:
        """Delete the file or folder created by ``claim`` or ``make_folder``."""
        self._require_own()
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Like ``discard``, but deferred until the application exits."""
        self._require_own()
        self._fs.deleteOnExit(self._path)

    def _require_own(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self.uri()} was not created by this run")
