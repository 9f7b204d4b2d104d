"""Folders of point text files as the Spark data source ``point_text``.

After ``spark.dataSource.register(PointTextSource)``::

    spark.read.format("point_text").option("dims", '{"emb64": 64}').load(folder)
    points.write.format("point_text").mode("append").save(folder)
    spark.readStream.format("point_text").option("dims", ...).load(folder)

``dims`` is a JSON object with the vector length of each collection. Reading gives one row
per good line, in the grammar of :mod:`proxima.functions.grammar`; other lines are left
out. Appending takes the columns ``collection``, ``text_id`` and ``vec`` and adds new files
below ``incoming/<collection>``, all of them or none; existing files are not touched.

A file is read by one task, and a stream's progress lists the files it has read. For very
large files, or hundreds of thousands of them, use :mod:`proxima.sources.text`.
"""

from __future__ import annotations

import io
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, DataSourceWriter, InputPartition, WriterCommitMessage

from proxima.functions.grammar import COLLECTION_FOLDER_PATTERN

_LINE = re.compile(r"([^#]*)#([+-]?[0-9]+(?: [+-]?[0-9]+)*) *(?:#.*)?", re.DOTALL | re.ASCII)
#: Bytes of small files that one task reads together.
_TASK_BYTES = 64 << 20


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    system, root = fs.FileSystem.from_uri(path) if re.match(r"[A-Za-z][\w+.-]+:", path) else (fs.LocalFileSystem(), path)
    return system, root.rstrip("/")


def _sizes(path: str) -> dict[str, int]:
    """The size of each file by its path below the folder. As elsewhere in Spark, names
    that start with a dot or an underscore are not data."""
    system, root = _folder(path)
    found = {x.path[len(root) + 1 :]: x.size for x in system.get_file_info(fs.FileSelector(root, recursive=True)) if x.is_file}
    return {name: size for name, size in sorted(found.items()) if not re.search(r"(^|/)[._]", name)}


@dataclass
class _Files(InputPartition):
    names: list[str]


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class _Lines:
    """Reads points from files, for tables and streams alike."""

    def __init__(self, options: dict[str, str]):
        self.path, self.dims = options["path"], json.loads(options.get("dims", "{}"))

    def divide(self, sizes: dict[str, int]) -> list[_Files]:
        parts, free = [], 0
        for name, size in sizes.items():
            if size > free or not parts:
                parts.append(_Files([]))
                free = _TASK_BYTES
            parts[-1].names.append(name)
            free -= size
        return parts or [_Files([])]

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, root = _folder(self.path)
        for name in partition.names:
            place = re.search(COLLECTION_FOLDER_PATTERN, name)
            dim = self.dims.get(place[1]) if place else None
            if dim is None:
                continue
            with system.open_input_stream(f"{root}/{name}", compression=None) as raw:
                # Lines end at LF, CR LF or CR, which become one LF here.
                for number, line in enumerate(io.TextIOWrapper(raw, "utf-8", errors="replace", newline=None), 1):
                    good = _LINE.fullmatch(line.removesuffix("\n"))
                    vec = [int(x) for x in good[2].split(" ")] if good else []
                    if len(vec) == dim and all(-(2**31) <= x < 2**31 for x in vec):
                        yield name, number, good[1], place[1], vec


class PointTextReader(_Lines, DataSourceReader):
    def partitions(self) -> list[_Files]:
        return self.divide(_sizes(self.path))


class PointTextStreamReader(_Lines, DataSourceStreamReader):
    """Reads every file once, whenever it arrives. Files must appear whole."""

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": list(_sizes(self.path))}

    def partitions(self, start: dict, end: dict) -> list[_Files]:
        seen, sizes = set(start["files"]), _sizes(self.path)
        return self.divide({name: sizes[name] for name in end["files"] if name not in seen})


class PointTextWriter(DataSourceWriter):
    """Tasks write hidden files; they get their names once all tasks are done. A task that
    is killed may leave its hidden file behind, which no reader sees."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> _Written:
        system, root = _folder(self.path)
        task, files = uuid.uuid4().hex, {}
        try:
            for row in rows:
                if row["collection"] not in files:
                    if not re.fullmatch(r"[^/]+", row["collection"] or ""):
                        raise ValueError(f"point text: {row['collection']!r} can't name a folder")
                    name = f"incoming/{row['collection']}/.part-{task}.txt"
                    system.create_dir(posixpath.dirname(f"{root}/{name}"), recursive=True)
                    files[row["collection"]] = name, system.open_output_stream(f"{root}/{name}")
                if re.search(r"[#\r\n]", row["text_id"] or "") or not row["vec"] or None in row["vec"]:
                    raise ValueError(f"point text: {row['text_id']!r} has no line that reads back")
                files[row["collection"]][1].write(f"{row['text_id'] or ''}#{' '.join(map(str, row['vec']))}\n".encode())
        except BaseException:
            for name, file in files.values():
                file.close()
                system.delete_file(f"{root}/{name}")
            raise
        for _, file in files.values():
            file.close()
        return _Written([name for name, _ in files.values()])

    def commit(self, messages: list[_Written | None]) -> None:
        system, root = _folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{root}/{name}", f"{root}/{name.replace('/.part-', '/part-')}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, root = _folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{root}/{name}")


class PointTextSource(DataSource):
    """See the module's text."""

    @classmethod
    def name(cls) -> str:
        return "point_text"

    def schema(self) -> str:
        return "file_name string, line_no bigint, text_id string, collection string, vec array<int>"

    def reader(self, schema) -> PointTextReader:
        return PointTextReader(dict(self.options))

    def streamReader(self, schema) -> PointTextStreamReader:
        return PointTextStreamReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> PointTextWriter:
        if overwrite:
            raise ValueError("point text: files can only be appended")
        return PointTextWriter(self.options["path"])
