"""Monthly delivery archives expanded into line rows.

Archives are found by file-name suffix with the ``binaryFile`` source and
expanded by ``mapInPandas`` with the standard ``zipfile`` module.  Members are
decompressed as they are read, in chunks of lines, so a task holds its archive
and one chunk.  The caller says which feed each member carries, so the output
feeds straight into ``route_feeds`` and the fixed-width parsers.

``binaryFile`` holds a whole archive in one row (up to 2 GB) and zip does
not split, so very large deliveries should arrive unpacked and enter as
text files instead.
"""

from __future__ import annotations

import io
import zipfile
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from carelake.functions.tasks import ship_by_value

ship_by_value(__name__)

ARCHIVE_LINE_SCHEMA = "archive string, member string, file_name string, line_no long, line string"
CHUNK_LINES = 50_000


def _expand(feed_names: dict[str, str], password: bytes | None, encoding: str):
    def expand(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        base = info.filename.rsplit("/", 1)[-1]
                        start = 1
                        with zf.open(info, pwd=password) as member:
                            # Records end at '\n' only; other characters stay in the line.
                            lines = io.TextIOWrapper(member, encoding, newline="\n")
                            while chunk := [line.removesuffix("\n") for line in islice(lines, CHUNK_LINES)]:
                                yield pd.DataFrame(
                                    {
                                        "archive": path,
                                        "member": info.filename,
                                        "file_name": feed_names.get(base, base),
                                        "line_no": range(start, start + len(chunk)),
                                        "line": chunk,
                                    }
                                )
                                start += len(chunk)

    return expand


def read_archives(
    spark: SparkSession,
    folder: str,
    suffix: str = ".zip",
    feed_names: dict[str, str] | None = None,
    password: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """(archive, member, file_name, line_no, line) for every line of every
    member of the archives in ``folder`` whose name ends with ``suffix``.

    ``feed_names`` maps the names of delivered members, without folders, to
    feeds; any other member keeps its own name.  ``password`` opens archives
    protected with classic zip encryption; pass it from a secret store, never
    from code or logs.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    pwd = password.encode() if password else None
    return files.mapInPandas(_expand(feed_names or {}, pwd, encoding), ARCHIVE_LINE_SCHEMA)
