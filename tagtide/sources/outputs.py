"""Named outputs at fixed paths in an output directory, which reruns replace without losing data.

Each run writes to a staging directory, which replaces e.g. ``out/tag_trend`` only once it is complete. The
previous output is backed up as ``out/_earlier/tag_trend/000001`` and so on. Spark's readers skip directories
whose names start with an underscore, so they see neither staged data nor backups.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tagtide.sources.filesystem import Location, TemporaryFolder

logger = logging.getLogger(__name__)

_STAGING_DIR = "_drafts"
_BACKUP_DIR = "_earlier"
_SETTINGS_FILE = "_settings.json"
_PART_PREFIX = "part-"


class Output:
    """A named output. ``settings`` describe the inputs and parameters that produce it, and are stored with it."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, **settings: object
    ) -> None:
        self._spark = spark
        self._root = Location(spark, output_dir)
        self._folder = self._root / name
        self._history = self._root / _BACKUP_DIR / name
        self._settings = json.dumps(settings, sort_keys=True)
        self.path = str(self._folder)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path to write to, and commit it as the output if the block exits without an error."""
        if unexpected_entries := [
            name for name in self._folder.names() if not name.startswith(_PART_PREFIX)
        ]:
            raise FileExistsError(
                f"{self.path} is not a result that can be replaced: it holds {unexpected_entries[0]}"
            )
        temp_dir = TemporaryFolder(self._spark, str(self._root / _STAGING_DIR))
        try:
            staging_dir = temp_dir / "result"
            yield str(staging_dir)
            (staging_dir / _SETTINGS_FILE).write_text(self._settings)
            self._swap_in(staging_dir)
        finally:
            temp_dir.remove()
        logger.info("wrote %s", self.path)

    def _swap_in(self, staging_dir: Location) -> None:
        """Back up the current output and move the staged one into place, rolling back on failure."""
        latest_version = max(
            (int(name) for name in self._history.names() if name.isdecimal()), default=0
        )
        backup_dir = self._history / f"{latest_version + 1:06d}"
        if self._folder.exists():
            self._history.make_folder()
            self._folder.move_to(backup_dir)
        try:
            staging_dir.move_to(self._folder)
        finally:
            if not self._folder.exists() and backup_dir.exists():
                backup_dir.move_to(self._folder)

    def is_finished(self) -> bool:
        """Return whether a complete output exists that was written with the same settings."""
        settings_file = self._folder / _SETTINGS_FILE
        return (
            self._folder.is_complete()
            and settings_file.exists()
            and settings_file.read_text() == self._settings
        )

    def earlier_paths(self) -> list[str]:
        """Return the paths of previous versions, oldest first, for comparison or for a retention job."""
        return [str(self._history / name) for name in self._history.names()]
