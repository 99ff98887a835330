"""Hadoop FileSystem helpers for managing folders and shared scratch space."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


class Folder:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def draft(self) -> "Folder":
        """Return a unique sibling staging path that Spark readers ignore."""
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)
        return self

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing to a staging path and renaming it."""
        staging_file = self.draft()
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A folder owned by this run. It must not already exist; only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._fs.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """A new, empty folder inside the shared one that ``spark.checkpoint.dir`` names.

    Data kept there survives the loss of any executor and lasts until the application ends. Only a
    local session may leave the setting out, in which case it is pointed at a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    folder = OwnedFolder(spark, f"{checkpoint_dir}/{prefix}-{uuid.uuid4().hex}")
    folder.create()
    folder.remove_on_exit()
    return folder
