"""Files that executors write to and read from shared storage, through Arrow's file systems."""

from __future__ import annotations

from posixpath import dirname

from pyarrow import NativeFile, fs


def create_file(path: str) -> NativeFile:
    """Open a new file for writing, with its folder."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(dirname(place), recursive=True)
    return system.open_output_stream(place, compression=None)


def open_file(path: str) -> NativeFile:
    """Open a file for reading at any position."""
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_file(place)
