"""Per-task spill files that are written once and then read once, both sequentially."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs


class SequentialFile:
    """Stores ``length`` records in a new file in ``work_dir``, or in memory if they fit in ``buffer_bytes``.

    File names are unique, so a task retried after executor loss never collides with the previous attempt's files.
    """

    def __init__(
        self, work_dir: str, dtype: np.dtype, length: int, buffer_bytes: int
    ) -> None:
        self.dtype = np.dtype(dtype)
        self.length = length
        self._path = None
        if length * self.dtype.itemsize <= buffer_bytes:
            self._stream = pa.BufferOutputStream()
        else:
            self._files, directory = fs.FileSystem.from_uri(
                quote(work_dir.replace("s3a://", "s3://", 1), safe=":/@")
            )
            self._path = f"{directory}/{uuid.uuid4().hex}"
            self._stream = self._files.open_output_stream(self._path, compression=None)

    def write(self, records: np.ndarray) -> None:
        """Append records."""
        self._stream.write(records.view(np.uint8))

    def rewind(self) -> None:
        """Finish writing and reopen for reading from the start."""
        if self._path:
            self._stream.close()
            self._stream = self._files.open_input_stream(self._path, compression=None)
        else:
            self._stream = pa.BufferReader(self._stream.getvalue())

    def read(self, count: int) -> np.ndarray:
        """Read the next ``count`` records."""
        return np.frombuffer(
            self._stream.read_buffer(count * self.dtype.itemsize), self.dtype
        )

    def discard(self) -> None:
        """Close and delete the file."""
        self._stream.close()
        if self._path:
            self._files.delete_file(self._path)
            self._path = None
