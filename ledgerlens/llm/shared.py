"""Sorted hash arrays in the cluster's shared folder, memory-mapped by the workers.

Tasks write one file per shard and array; a file appears under its name only when
it is whole, and a repeated task writes the same content, so lost executors do no
harm. Workers map the files: the tables may be larger than a worker's memory.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def array_folder(spark: SparkSession, name: str) -> str:
    """A new folder for arrays, as a URI or an absolute path."""
    path = work_dir(spark, name)
    return "file:///" + path[5:].lstrip("/") if path.startswith("file:/") else path


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(values), allow_pickle=False)
    store.move(part, f"{root}/{name}.npy")


def load_array(folder: str, name: str) -> np.ndarray | None:
    """The array, mapped into memory, or None if no task wrote it.

    From a store that is no file system of this machine, the file is first copied
    to a temporary file that goes when the worker ends.
    """
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}.npy"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        fs.copy_files(path, copy.name, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        return np.load(copy.name, mmap_mode="r")


def shard_bits(rows: int, rows_per_shard: int = 1 << 20) -> int:
    """Leading hash bits that name a shard, so that shards stay near the given size."""
    return max(0, (max(rows, 1) - 1).bit_length() - (rows_per_shard - 1).bit_length())


def shard_of(key: Column, bits: int) -> Column:
    """The leading bits of a signed 64-bit hash column."""
    return (F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0)).cast("int")


class HashArrays:
    """Looks up values by hash in the shards that ``save_shard`` wrote."""

    def __init__(self, folder: str, bits: int, fields: tuple[str, ...], keys: str = "key") -> None:
        self.folder, self.bits, self.fields, self.keys, self.open = folder, bits, fields, keys, {}

    @staticmethod
    def save_shard(folder: str, shard: int, keys: np.ndarray, **values: np.ndarray) -> None:
        order = np.argsort(keys)
        for field, array in values.items():
            save_array(folder, f"{field}-{shard}", array[order])
        save_array(folder, f"key-{shard}", keys[order])

    def shard(self, number: int) -> tuple[np.ndarray, ...] | None:
        if number not in self.open:
            keys = load_array(self.folder, f"{self.keys}-{number}")
            self.open[number] = keys is not None and len(keys) and (keys, *(load_array(self.folder, f"{x}-{number}") for x in self.fields))
        return self.open[number] or None

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which of the hashes, none of them 0, are there."""
        if self.fields != (self.keys,):
            return HashArrays(self.folder, self.bits, (self.keys,), self.keys).contains(keys)
        return self.lookup(keys)[0] > 0

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """One float64 array per field; absent keys have 0."""
        asked, back = np.unique(keys, return_inverse=True)
        found = [np.zeros(len(asked)) for _ in self.fields]
        shards = (asked >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(asked), np.int64)
        for number in np.unique(shards):
            if arrays := self.shard(int(number)):
                low, high = np.searchsorted(shards, (number, number + 1))
                at = np.minimum(np.searchsorted(arrays[0], asked[low:high]), len(arrays[0]) - 1)
                hit = arrays[0][at] == asked[low:high]
                for out, values in zip(found, arrays[1:], strict=True):
                    out[low:high][hit] = values[at[hit]]
        return tuple(x[back] for x in found)
