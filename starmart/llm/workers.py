"""Python functions on executors: makes sure that every worker can import this package."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).resolve().parents[1]
_shared_with: list[str] = []


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, as ``--py-files`` would."""
    context = spark.sparkContext
    if context.applicationId in _shared_with:
        return
    path = Path(tempfile.mkdtemp(prefix="starmart-code-")) / "starmart.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(PACKAGE.rglob("*.py")):
            archive.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(path))
    _shared_with.append(context.applicationId)


def text_function(function: Callable, returns: str) -> Callable:
    """A column function that runs ``function`` on one value at a time.

    Values travel in batches of a hundred rows, so a few very long texts never
    fill a worker's memory.  The work on a whole text outweighs the transfer.
    """
    share_package(SparkSession.active())
    return F.udf(function, returns)
