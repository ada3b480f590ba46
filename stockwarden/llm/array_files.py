"""Named arrays in a file on shared storage, written and read inside tasks."""

import uuid
from collections.abc import Mapping
from posixpath import dirname
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

Arrays = dict[str, np.ndarray]


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an Arrow file that gets its name only once it is whole, so a task may be retried."""
    file_system, path = _resolve_filesystem(uri)
    lists = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    row = pa.record_batch(lists)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(dirname(path))
    with file_system.open_output_stream(draft) as out, pa.ipc.new_file(
        out, row.schema
    ) as writer:
        writer.write_batch(row)
    file_system.move(draft, path)


def mmap_arrays(uri: str) -> Arrays:
    """Read-only views of a file, memory-mapped if it is mounted and otherwise fetched whole."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        row = pa.ipc.open_file(file).get_batch(0)
    return {name: row[name].values.to_numpy() for name in row.column_names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )
    is_mounted = isinstance(file_system, fs.LocalFileSystem)
    return fs.LocalFileSystem(use_mmap=True) if is_mounted else file_system, path
