"""Any stored file as lines of text, read in pieces by several tasks.

A file is cut into byte ranges.  A task returns the lines that *start* in its range and reads on to
the end of the last one.  A line feed is never part of a longer UTF-8 sequence, valid or not, so
each line can be decoded alone and reads as if the file were decoded whole.

Line numbers need the number of lines before a piece.  Only files of more than one piece are read
for that, and only their line feeds are counted; the pieces' counts, not the text, are then summed.

Spark's own readers skip names that start with ``.`` or ``_``, so executors list the folders, one
level of the tree per job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailledger.session import scratch_path, ship_package
from mailledger.sinks.files import UNFINISHED, filesystem, spread

_ENTRY = "path string, size bigint"  # size is NULL for folders
_COUNTED = "path string, size bigint, start bigint, end bigint, lines bigint"
_LINES = "object_key string, line_no bigint, line string"
_LINE_ARROW = pa.schema([("object_key", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
_READ_BYTES = 1 << 20
_ROWS = 10_000  # of one Arrow batch


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` below ``root`` and ``size`` of every file, hidden ones too.

    Only what an interrupted export left unfinished is no stored file.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                inside = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}" if folder else base))
                yield pa.record_batch({
                    "path": pa.array([i.path[len(base) + 1:] for i in inside], pa.string()),
                    "size": pa.array([i.size if i.type == pafs.FileType.File else None for i in inside], pa.int64()),
                })

    ship_package(spark)
    tree = scratch_path(spark, "file-tree")
    folders, level = spark.createDataFrame([("", None)], _ENTRY), 0
    while not folders.isEmpty():
        spread(folders, "path").mapInArrow(list_folders, _ENTRY).write.parquet(f"{tree}/level={level}")
        folders = spark.read.schema(_ENTRY).parquet(f"{tree}/level={level}").filter("size IS NULL")
        level += 1
    return spark.read.schema(_ENTRY).parquet(tree).filter("size IS NOT NULL").filter(~F.col("path").rlike(UNFINISHED)).select("path", "size")


def _next_line(source: pa.NativeFile, at: int, limit: int) -> int:
    """The first byte from ``at`` on where a line starts; ``limit`` if none starts before it."""
    if at == 0:
        return 0
    at -= 1  # a line starts behind a line feed
    source.seek(at)
    while at < limit and (block := source.read(min(_READ_BYTES, limit - at))):
        found = block.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(block)
    return limit


def _line_blocks(source: pa.NativeFile, start: int, end: int, size: int) -> Iterator[bytes]:
    """Blocks of whole lines, together those that start from byte ``start`` up to before ``end``."""
    begin = _next_line(source, start, end)
    if begin >= end:
        return
    stop = _next_line(source, end, size)
    source.seek(begin)
    pending: list[bytes] = []
    while begin < stop:
        block = source.read(min(_READ_BYTES, stop - begin))
        if not block:
            raise EOFError("a stored file became shorter while it was read")
        begin += len(block)
        cut = block.rfind(b"\n") + 1
        if cut:
            yield b"".join([*pending, block[:cut]])
            pending = []
        if cut < len(block):
            pending.append(block[cut:])
    if pending:
        yield b"".join(pending)


def _text_lines(block: bytes) -> list[str]:
    """The lines of a block without their LF or CRLF; invalid UTF-8 becomes U+FFFD."""
    lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    return lines if lines[-1] else lines[:-1]


def _with_lines_before(pieces: DataFrame, root: str) -> DataFrame:
    """Pieces of long files with ``before``, the number of lines that start in the file's earlier ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            counts = []
            for piece in batch.to_pylist():
                at, lines = max(piece["start"] - 1, 0), int(piece["start"] == 0)
                with fs.open_input_file(f"{base}/{piece['path']}") as source:
                    source.seek(at)
                    while at < piece["end"] - 1 and (block := source.read(min(_READ_BYTES, piece["end"] - 1 - at))):
                        lines += block.count(b"\n")
                        at += len(block)
                counts.append(lines)
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "lines"])

    counted = spread(pieces, "path", "start").mapInArrow(count, _COUNTED)
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")


def read_file_lines(spark: SparkSession, root: str, piece_bytes: int = 32 << 20) -> DataFrame:
    """``object_key``, ``line_no`` (from 1) and ``line`` of every line of the files below ``root``.

    Lines end in LF or CRLF.  Text behind the last line end is a line unless it is empty, so an
    empty file has none.  A task holds one block of lines at a time, however long the file is;
    ``piece_bytes`` only sets how the work is divided and never shows in the rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for piece in batch.to_pylist():
                number = piece["before"]
                with fs.open_input_file(f"{base}/{piece['path']}") as source:
                    for block in _line_blocks(source, piece["start"], piece["end"], piece["size"]):
                        lines = _text_lines(block)
                        for first in range(0, len(lines), _ROWS):
                            part = lines[first:first + _ROWS]
                            numbers = range(number + 1, number + len(part) + 1)
                            yield pa.record_batch([[piece["path"]] * len(part), numbers, part], schema=_LINE_ARROW)
                            number += len(part)

    ship_package(spark)
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(piece_bytes).cast("bigint")))
    pieces = stored_files(spark, root).filter("size > 0").select("path", "size", start.alias("start"))
    pieces = pieces.withColumn("end", F.least(F.col("start") + piece_bytes, "size"))
    short = pieces.filter(F.col("size") <= piece_bytes).withColumn("before", F.lit(0).cast("bigint"))
    long = _with_lines_before(pieces.filter(F.col("size") > piece_bytes), root)
    return spread(short.unionByName(long), "path", "start").mapInArrow(read, _LINES)
