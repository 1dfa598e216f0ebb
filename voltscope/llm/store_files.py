"""Binary files in the folder that all executors share.

Tasks may run twice.  Every attempt therefore writes files of its own name, and
the table of files that Spark commits decides which of them count.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _located(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> tuple[str, NativeFile]:
    """The address of a new file in ``folder`` and the file, open for writing."""
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """A stored file, open for reading at any place."""
    store, path = _located(uri)
    return store.open_input_file(path)
