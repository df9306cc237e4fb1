"""Files that tasks write into a folder shared by all machines."""

from __future__ import annotations

import json
import uuid

from pyarrow import fs


class TaskFile:
    """A file of JSON lines that appears under its name only when it is finished.

    ``folder`` is a path or URI of any file system that all executors reach.
    Until then the lines are in a draft of the attempt's own, which Spark's
    readers skip, so a lost or repeated task leaves no half file behind.
    """

    def __init__(self, folder: str, name: str) -> None:
        self.store, root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(root, recursive=True)
        self.final, self.draft = f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.draft, compression=None)

    def write(self, entry: dict) -> None:
        self.out.write((json.dumps(entry, ensure_ascii=False) + "\n").encode())

    def close(self, keep: bool = True) -> None:
        """Publish the file, replacing an earlier attempt's, or drop it."""
        self.out.close()
        if keep:
            self.store.move(self.draft, self.final)
        else:
            self.store.delete_file(self.draft)
