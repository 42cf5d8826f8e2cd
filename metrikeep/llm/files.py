"""Binary file I/O for tasks, on storage shared by all nodes."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 2**20
NAME_DIGITS = 32


class Folder:
    """A folder identified by a `Location.uri`."""

    def __init__(self, uri: str):
        self.files, self.path = FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.path}/{name}")


class StagedFile:
    """A file written to a hidden path, then published under a content-addressed name.

    This ensures that a rerun task never changes the contents of a file referenced by an index, and
    that a failed task leaves no partial file visible.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.size = 0
        self._path = f"{folder.path}/.{uuid.uuid4().hex}"
        self._digest = hashlib.sha256()
        folder.files.create_dir(folder.path)
        self._stream = folder.files.open_output_stream(self._path, None, BUFFER_BYTES)

    def write(self, data: bytes) -> int:
        """Append `data` and return its offset."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        name = self._digest.hexdigest()[:NAME_DIGITS] + suffix
        self.folder.files.move(self._path, f"{self.folder.path}/{name}")
        return name
