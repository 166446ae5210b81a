"""Intermediate tables in the shared folder, and small model files that workers map into memory."""

from __future__ import annotations

import atexit
import ctypes
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from surgecast.session import fresh_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a new Parquet table, so that later steps neither repeat nor lose the work."""
    path = f"{fresh_work_dir(frame.sparkSession, purpose)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function over batches, which gives freed memory back to the system at its end.

    Spark keeps its Python workers for later tasks. What they hold meanwhile is missing to the steps that follow.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library keeps freed memory until it is asked.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return whole


class Shipped:
    """Arrays in one file that Spark copies to every executor and that workers map into memory.

    The file is small whatever the size of the corpus; what grows with the corpus goes into ``stored`` tables.
    """

    def __init__(self, spark: SparkSession, **arrays: np.ndarray) -> None:
        self.name = f"arrays-{uuid.uuid4().hex}"
        self.layout: dict[str, tuple[str, int, tuple[int, ...]]] = {}
        folder = tempfile.mkdtemp(prefix="surgecast-")
        path = f"{folder}/{self.name}"
        with open(path, "wb") as out:
            for key, values in arrays.items():
                out.write(b"\0" * (-out.tell() % 8))
                self.layout[key] = (values.dtype.str, out.tell(), values.shape)
                out.write(np.ascontiguousarray(values).tobytes())
            out.write(b"\0" * 8)
        # Spark serves the file to executors, also to later ones, until the session ends.
        spark.sparkContext.addFile(path)
        atexit.register(shutil.rmtree, folder, ignore_errors=True)

    def arrays(self) -> dict[str, np.ndarray]:
        path = SparkFiles.get(self.name)
        return {key: np.memmap(path, dtype, "r", at, shape) if np.prod(shape) else np.zeros(shape, dtype)
                for key, (dtype, at, shape) in self.layout.items()}


class ArrayFolder:
    """Arrays that tasks write into a shared folder and others map into memory.

    Where the folder isn't a local or mounted one, a worker copies a file into its own temporary folder first and
    gives the space back when it is done with the array.
    """

    def __init__(self, address: str) -> None:
        self.address = address

    def write(self, name: str, values: np.ndarray) -> None:
        """A task that runs again replaces its file by an equal one."""
        store, root = fs.FileSystem.from_uri(self.address)
        draft = f"{root}/{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
        store.move(draft, f"{root}/{name}")

    def read(self, name: str, dtype: type) -> np.ndarray:
        store, root = fs.FileSystem.from_uri(self.address)
        path = f"{root}/{name}"
        if not store.get_file_info(path).size:
            return np.zeros(0, dtype)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as file:
            shutil.copyfileobj(file, copy, 1 << 20)
            copy.flush()
            return np.memmap(copy.name, dtype, "r")
