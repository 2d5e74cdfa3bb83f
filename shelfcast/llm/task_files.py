"""Files that tasks write and read themselves, on any file system that Arrow reaches."""

import hashlib
import uuid

from pyarrow import fs


class SharedFolder:
    """A shared folder, given by its URI."""

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(uri)

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a range of a file, by default all of it."""
        with self.system.open_input_file(f"{self.path}/{name}") as file:
            return file.read() if length is None else file.read_at(length, offset)


class AtomicFileWriter:
    """A file that appears only when it is complete, under a name made from its content.

    A task that is lost leaves only a hidden draft, and one that runs twice publishes the same file twice.
    """

    def __init__(self, folder: SharedFolder):
        folder.system.create_dir(folder.path)
        self._folder = folder
        self._draft = f"{folder.path}/.draft-{uuid.uuid4().hex}"
        self._stream = folder.system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Add bytes, giving their offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close the file and give its final name."""
        self._stream.close()
        name = self._digest.hexdigest() + suffix
        self._folder.system.move(self._draft, f"{self._folder.path}/{name}")
        return name
