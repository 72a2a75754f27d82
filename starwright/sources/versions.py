"""Versioned directories, so that a rewrite never modifies files that readers are using."""

from pyspark.sql import DataFrame, SparkSession

from starwright.sources import files

_PUBLISHED_MARKER_PREFIX = "_published-"


class VersionedDirectory:
    """A directory with version subdirectories `v0`, `v1`, and so on. Supports a single writer.

    A version becomes visible only when it is published, which creates a marker file. If the writer fails before then,
    the previous version stays current and the retry reuses the version number. This class never deletes old versions.
    """

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory
        self._known: int | None = None

    def latest(self) -> int | None:
        """Return the latest published version, or None if there is none.

        Once a version is cached, later calls check for newer markers instead of listing the directory again, since a
        long-running stream accumulates many versions.
        """
        if self._known is None:
            markers = (
                name
                for name in files.list_names(self._spark, self._folder)
                if name.startswith(_PUBLISHED_MARKER_PREFIX)
            )
            self._known = max(
                (int(name.removeprefix(_PUBLISHED_MARKER_PREFIX)) for name in markers),
                default=None,
            )
        while self._known is not None and files.exists(
            self._spark, self._marker(self._known + 1)
        ):
            self._known += 1
        return self._known

    def upcoming(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def path(self, version: int) -> str:
        return f"{self._folder}/v{version}"

    def publish(self, version: int, metadata: str = "") -> None:
        files.create_text_atomically(self._spark, self._marker(version), metadata)

    def latest_note(self) -> str | None:
        """Return the metadata stored in the latest version's marker file, or None if nothing is published."""
        latest = self.latest()
        return (
            None
            if latest is None
            else files.read_text(self._spark, self._marker(latest))
        )

    def write(self, df: DataFrame) -> None:
        """Write `df` as the next version and publish it."""
        version = self.upcoming()
        df.write.mode("overwrite").parquet(self.path(version))
        self.publish(version)

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self._spark.read.parquet(self.path(self.require_latest()))

    def require_latest(self) -> int:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been published in {self._folder} yet")
        return latest

    def _marker(self, version: int) -> str:
        return f"{self._folder}/{_PUBLISHED_MARKER_PREFIX}{version}"
