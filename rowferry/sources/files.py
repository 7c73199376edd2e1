"""Small control files on Spark-accessible storage: a local disk, HDFS or an object store."""

import json
import uuid

from pyspark.sql import SparkSession

from rowferry.errors import ConcurrentCommitError


class Folder:
    """A folder accessed through the session's Hadoop file system configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or [] if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, name: str, new_name: str) -> bool:
        """Rename a file or folder to its final path. Return False if that exists or on failure."""
        destination = self._child(new_name)
        self._fs.mkdirs(destination.getParent())
        return not self._fs.exists(destination) and self._fs.rename(
            self._child(name), destination
        )

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")


class VersionedManifest:
    """A small JSON manifest that tracks the current data folders.

    Each update publishes a new numbered file by atomic rename, and the highest version is current.
    Readers therefore never see a partial load, and if two writers read the same version, only one
    can commit the next.
    """

    _FOLDER = "commits"

    def __init__(self, folder: Folder):
        self._folder = folder
        self._version = 0
        self._document: dict | None = None

    def read(self) -> dict | None:
        """Return the latest document, or None before the first commit."""
        latest_version = self._version or self._highest_listed()
        while self._folder.exists(self._file(latest_version + 1)):
            latest_version += 1
        if latest_version != self._version:
            self._document = json.loads(
                self._folder.read_text(self._file(latest_version))
            )
            self._version = latest_version
        return self._document

    def write(self, document: dict) -> None:
        """Commit `document` as the version after the one last read, unless it is unchanged."""
        text = json.dumps(document)
        if json.loads(text) == self._document:
            return
        temp_file = f"{self._FOLDER}/{uuid.uuid4().hex}.tmp"
        self._folder.create(temp_file, text)
        if not self._folder.publish(temp_file, self._file(self._version + 1)):
            raise ConcurrentCommitError(
                f"{self._folder.uri} was changed by another writer"
            )
        self._version += 1
        self._document = json.loads(text)

    def _highest_listed(self) -> int:
        names = self._folder.names(self._FOLDER)
        versions = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        return max(versions, default=0)

    def _file(self, version: int) -> str:
        return f"{self._FOLDER}/{version:010d}.json"
