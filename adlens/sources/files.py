"""Driver-side file system access for listing folders and small marker files.

pyarrow's file system layer reaches local disks, HDFS and object stores with the same
calls. Only names and empty markers pass through here; data is read and written by Spark.
"""

from __future__ import annotations

from pyarrow import fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if "://" not in uri:
        local = uri[len("file:"):] if uri.startswith("file:") else uri
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(uri)


def is_file(uri: str) -> bool:
    """True when ``uri`` names a single file rather than a folder."""
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type == pafs.FileType.File


def total_size(uris: list[str], stop_above: int | None = None, batch: int = 64) -> int:
    """Sum of the sizes of the given files, asked in batches.

    With ``stop_above``, stops as soon as the sum passes it, so proving that a side
    derived from a large table is large costs a few metadata requests, not one per file.
    """
    total = 0
    for start in range(0, len(uris), batch):
        chunk = uris[start:start + batch]
        fs, _ = filesystem(chunk[0])
        paths = [filesystem(u)[1] for u in chunk]
        total += sum(max(info.size or 0, 0) for info in fs.get_file_info(paths))
        if stop_above is not None and total > stop_above:
            break
    return total
