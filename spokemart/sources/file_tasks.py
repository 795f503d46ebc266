"""Executor-side file I/O for cases that Spark's built-in readers and writers do not support."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def write_files(root: str, folder: str, batches: Batches) -> Batches:
    """Atomically write each (day, file_name, content) row to its own file."""
    file_system, base_path = open_file_system(root)
    file_system.create_dir(f"{base_path}/_drafts")
    temp_path = f"{base_path}/_drafts/{uuid.uuid4().hex}"
    for batch in batches:
        for day in batch["day"].unique().to_pylist():
            file_system.create_dir(f"{base_path}/{day}/{folder}")
        file_keys = zip(batch["day"].to_pylist(), batch["file_name"].to_pylist())
        for (day, name), content in zip(file_keys, batch["content"]):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a file name.")
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{base_path}/{day}/{folder}/{name}")
        yield pa.record_batch({"files": [batch.num_rows]})


def find_unlisted_files(places: list[str], batches: Batches) -> Batches:
    """Yield the paths of empty and hidden files at `places[id]` for each input `id`."""
    for index in (index for batch in batches for index in batch["id"].to_pylist()):
        location = places[index]
        file_system, path = open_file_system(location)
        file_infos = [file_system.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = [
                info
                for info in file_system.get_file_info(fs.FileSelector(path))
                if info.is_file
            ]
        unlisted = [
            info for info in file_infos if not info.size or _hidden(info.base_name)
        ]
        paths = [location + info.path[len(path) :] for info in unlisted]
        yield pa.record_batch({"path": pa.array(paths, pa.string())})


def read_files(batches: Batches) -> Batches:
    """Read the file at each row's `path` and append it as a `content` column."""
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            folder, _, name = path.rpartition("/")
            file_system, base_path = open_file_system(folder)
            with file_system.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([stream.read()])
                )


def _hidden(name: str) -> bool:
    """Return whether Spark's file sources skip, or cannot open, a file with this name."""
    underscored = name.startswith("_") and "=" not in name
    return (
        underscored
        or name.startswith(".")
        or name.endswith("._COPYING_")
        or ":" in name
    )


def open_file_system(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    if hadoop_path.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_path.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
