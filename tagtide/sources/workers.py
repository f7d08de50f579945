"""Distribute the library to the executors' Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tagtide.sources.filesystem import TemporaryFolder
from tagtide.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = (
        TemporaryFolder(spark, get_shared_folder(spark))
        / f"tagtide-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path.qualified()))
    _contexts_with_library.add(sc)
