"""Files as tasks see them, through ``pyarrow.fs``: on a shared mount, HDFS, S3 or GCS.

Names that come from data are stored escaped, so that any text is a safe name. What a file system
cannot hold, a name too long for it or a chosen modification time, goes into the small CSV table
``_names`` in the same folder.
"""

import csv
import hashlib
import io
import os
import re
import sys
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle

# Tasks receive the code below with their functions, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME_METADATA_FOLDER = "_names"

_MAX_NAME_BYTES = 255
_MAX_FOLDER_BYTES = 400
_NAME_METADATA_COLUMNS = ["name", "stored_as", "modified_us"]


def escape_name(name: str) -> str:
    """A single, visible file name for any text. One that does not fit gets a hash in its middle."""
    escaped = re.sub(
        r"[%:/\x00-\x1f]|^[._]", lambda hit: f"%{ord(hit[0]):02X}", name
    ).encode()
    if len(escaped) > _MAX_NAME_BYTES:
        digest = hashlib.sha256(escaped).hexdigest().encode()
        escaped = b"~".join([escaped[:128], digest, escaped[-32:]])
    return escaped.decode(errors="ignore")


class Folder:
    """The files below a qualified URI. Paths are relative to it and start with a slash."""

    def __init__(self, uri: str):
        self.files, self.root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))

    def size(self, path: str) -> int | None:
        return self.files.get_file_info(self.root + path).size

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(self.files.open_input_file(self.root + path))

    def write_draft(self, chunks: Iterable[bytes]) -> str:
        """Write a hidden file with a new name, and return its path."""
        draft = f"/.draft-{uuid.uuid4().hex}"
        with self.files.open_output_stream(
            self.root + draft, compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return draft

    def discard(self, draft: str) -> None:
        if self.size(draft) is not None:
            self.files.delete_file(self.root + draft)

    def publish(
        self, draft: str, names: list[str], modified_us: int | None = None
    ) -> None:
        """Give a draft its place in one step. ``names`` are its folders and itself, unescaped."""
        folder, names = "", list(names)
        while len(names) > 1 and names[0] and len(folder.encode()) < _MAX_FOLDER_BYTES:
            folder = self._enter(folder, names.pop(0))
            self.files.create_dir(self.root + folder)
        if modified_us is not None and isinstance(self.files, fs.LocalFileSystem):
            os.utime(self.root + draft, ns=(modified_us * 1000,) * 2)
            modified_us = None
        target = self._enter(folder, "/".join(names), modified_us)
        self.files.move(self.root + draft, self.root + target)

    def entries(
        self, path: str, escaped: bool
    ) -> Iterable[tuple[str, str, int | None, int]]:
        """Name, stored name, size and time in microseconds; a folder has no size."""
        infos = self.files.get_file_info(fs.FileSelector(self.root + path))
        notes = {}
        if escaped and any(info.base_name == NAME_METADATA_FOLDER for info in infos):
            notes = self._notes(f"{path}/{NAME_METADATA_FOLDER}")
        for info in infos:
            stored = info.base_name
            modified_us = (info.mtime_ns or 0) // 1000
            if info.type not in (fs.FileType.File, fs.FileType.Directory):
                continue
            if not escaped:
                yield stored, stored, info.size, modified_us
            elif stored[0] not in "._":
                name, _, noted_us = notes.get(stored, (unquote(stored), stored, ""))
                yield name, stored, info.size, int(noted_us or modified_us)

    def _enter(self, folder: str, name: str, modified_us: int | None = None) -> str:
        """The path for a name in a folder, after noting whatever that path does not tell."""
        stored = escape_name(name) or "%"
        if unquote(stored) != name or modified_us is not None:
            note = io.StringIO()
            notes = f"{self.root}{folder}/{NAME_METADATA_FOLDER}"
            csv.writer(note).writerows(
                [_NAME_METADATA_COLUMNS, [name, stored, modified_us]]
            )
            self.files.create_dir(notes)
            draft = self.root + self.write_draft([note.getvalue().encode()])
            self.files.move(
                draft, f"{notes}/{hashlib.sha256(stored.encode()).hexdigest()}.csv"
            )
        return f"{folder}/{stored}"

    def _notes(self, folder: str) -> dict[str, list[str]]:
        notes = {}
        for name, *_ in self.entries(folder, escaped=False):
            with io.TextIOWrapper(
                self.open(f"{folder}/{name}"), "utf-8", newline=""
            ) as lines:
                _, note = csv.reader(lines)
            notes[note[1]] = note
        return notes
