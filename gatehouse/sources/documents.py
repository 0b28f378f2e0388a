"""A Spark data source that writes text documents, one file for each.

Rows (``file_name``, ``text``) of one document must be next to each other and in
order, all in one partition. Lines are written as they come, so a document may be
larger than a task's memory. Tasks write under names of their own, and the files
get their final names once all tasks have succeeded: a lost or repeated task
leaves no half-written document behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import Row, StructType


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: the name that each was written under, and its final one."""

    files: list[tuple[str, str]]


class DocumentWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, rows: Iterator[Row]) -> Written:
        system, folder = file_system(self.folder)
        written = []
        for name, lines in groupby(rows, key=lambda r: r.file_name):
            own = f"{folder}/_writing-{uuid.uuid4().hex}"
            with system.open_output_stream(own, compression=None) as out:
                for line in lines:
                    out.write(line.text.encode() + b"\n")
            written.append((own, f"{folder}/{name}"))
        return Written(written)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = file_system(self.folder)
        for message in messages:
            for own, final in message.files if message else []:
                system.move(own, final)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what the tasks that did succeed have written."""
        system, _ = file_system(self.folder)
        for message in messages:
            for own, _ in message.files if message else []:
                system.delete_file(own)


class DocumentSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "text_documents"

    def schema(self) -> str:
        return "file_name string, text string"

    def writer(self, schema: StructType, overwrite: bool) -> DocumentWriter:
        return DocumentWriter(self.options["path"])


def write_documents(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` (``file_name``, ``line_no``, ``text``) as one file per name in a new ``folder``."""
    system, path = file_system(folder)
    if system.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    system.create_dir(path, recursive=True)
    lines.sparkSession.dataSource.register(DocumentSource)
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "text")
     .write.format("text_documents").mode("append").save(folder))
