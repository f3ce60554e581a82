"""Lines of stored files equal those of the files read whole, however they are cut into pieces."""

from __future__ import annotations

import os
import random

import pytest
from mailledger.sources import file_lines
from mailledger.sources.file_lines import read_file_lines


def whole(content: bytes) -> list[str]:
    lines = content.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    return lines if lines[-1] else lines[:-1]


def expected(files: dict[str, bytes]) -> set[tuple]:
    return {(key, n, line) for key, content in files.items() for n, line in enumerate(whole(content), 1)}


def odd_files() -> dict[str, bytes]:
    """Contents made up for the test: every line end, broken characters and long lines, in hidden folders too."""
    draw = random.Random(5)
    pieces = [b"\n", b"\r\n", b"\r", b"a", "ñ".encode(), "漢".encode(), b"\xf0\x9f", b"\xff", b"\xef\xbb\xbf", b"word " * 9]
    files = {f".hidden/_more/{k}": b"".join(draw.choices(pieces, k=draw.randrange(60))) for k in range(40)}
    return files | {"empty": b"", "_one": b"\n", "a/b/c.txt": b"x\r", "a/b.txt": b"x\n\n", "long": b"y" * 3000 + b"\nz", "ends": b"q" * 64 + b"\n"}


@pytest.mark.parametrize(("piece", "block"), [(1, 7), (7, 3), (64, 5), (65, 1 << 20), (1 << 25, 1 << 20)])
def test_pieces_never_show(tmp_path, piece, block, monkeypatch):
    monkeypatch.setattr(file_lines, "_READ_BYTES", block)
    path = tmp_path / "file"
    for content in odd_files().values():
        path.write_bytes(content)
        found = []
        with file_lines.pafs.LocalFileSystem().open_input_file(str(path)) as source:
            for start in range(0, len(content), piece):
                end = min(start + piece, len(content))
                found += [x for b in file_lines._line_blocks(source, start, end, len(content)) for x in file_lines._text_lines(b)]
        assert found == whole(content)


@pytest.mark.parametrize("piece", [50, 1 << 25])
def test_files_of_a_folder(spark, tmp_path, piece):
    files = odd_files()
    for key, content in {**files, "a/.tmp-" + "0f" * 16: b"left by a stopped task"}.items():
        os.makedirs(tmp_path / os.path.dirname(key), exist_ok=True)
        (tmp_path / key).write_bytes(content)
    rows = [tuple(r) for r in read_file_lines(spark, str(tmp_path), piece).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(files)


def test_an_empty_root_has_no_lines(spark, tmp_path):
    assert read_file_lines(spark, str(tmp_path)).isEmpty()
