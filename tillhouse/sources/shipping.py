"""Distribute the library to executors for jobs that run Python code on them."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder

LIBRARY_ARCHIVE = "tillhouse-library.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that lack it, once per application."""
    package_dir = Path(tillhouse.__file__).parent
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(LIBRARY_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(
            Folder(spark, create_scratch_folder(spark, "library")).write(
                LIBRARY_ARCHIVE, buffer.getvalue()
            )
        )
