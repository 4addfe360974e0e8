"""Helpers for running Python UDFs on executors with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.storage import get_shared_folder, write_file

BATCH_BYTES = 2 * 1024**2
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "quayside-code.zip"
_UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap Arrow batches at `BATCH_BYTES` unless a limit is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    with _UPLOAD_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            archive_path = f"{get_shared_folder(spark)}/{_ARCHIVE_NAME}"
            write_file(spark, archive_path, _zip_package(Path(__file__).parents[1]))
            spark.sparkContext.addPyFile(archive_path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def make_batch_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that processes one Arrow batch at a time."""
    prepare_workers(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        result = function(values)
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, result_type)


def make_scalar_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that processes one value at a time. Values are transferred in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_elementwise(batch: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in batch.to_pylist()], arrow_type)

    return make_batch_udf(spark, apply_elementwise, result_type)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
