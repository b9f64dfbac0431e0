"""Make this package importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardledger.storage.scratch import create_scratch_folder

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-sources.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors once per application, so it need not be installed there.

    Do nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    context = spark.sparkContext
    if not PACKAGE_DIR.is_dir() or any(
        path.endswith(ARCHIVE_NAME) for path in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = create_scratch_folder(spark, "sources")
    folder.write_bytes(ARCHIVE_NAME, buffer.getvalue())
    context.addPyFile(folder.path_of(ARCHIVE_NAME))
