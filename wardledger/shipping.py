"""Distribute this package to executors so that tasks can import it."""

from __future__ import annotations

import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it once, as executors may not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    archive_path = Path(sc._temp_dir, f"{package_dir.name}-modules.zip")
    with _ship_lock:
        if package_dir.is_dir() and not archive_path.exists():
            with zipfile.ZipFile(archive_path, "w") as archive:
                for file in package_dir.rglob("*.py"):
                    archive.write(file, file.relative_to(package_dir.parent))
            sc.addPyFile(str(archive_path))
