"""Distribution of this package to the executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from millrace.scratch import new_scratch_dir

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, once per application.

    Skipped if the package was loaded from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    zip_location = (
        new_scratch_dir(spark, "sources") / f"{_PACKAGE_DIR.name}-sources.zip"
    )
    zip_location.create(buffer.getvalue())
    sc.addPyFile(zip_location.uri())
    _shipped_contexts.add(sc)
