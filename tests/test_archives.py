"""Delivery archives against the lines that were packed into them."""

from __future__ import annotations

import zipfile

from carelake.sources import archives


def test_members_come_back_line_by_line(spark, tmp_path, monkeypatch):
    # Made-up deliveries: a member in a folder, one without a last line end, an empty one.
    monkeypatch.setattr(archives, "CHUNK_LINES", 2)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("out/claims.txt", "one\n\ntwo\r\nthree  é\nfour\n")
        z.writestr("notes.txt", "last line\nhas no end")
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as z:
        z.writestr("claims.txt", "")
        z.writestr("other.txt", "x\n")
    (tmp_path / "c.txt").write_text("no archive")
    rows = archives.read_archives(spark, str(tmp_path), feed_names={"claims.txt": "Main_Claims"}).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == [
        ("Main_Claims", 1, "one"), ("Main_Claims", 2, ""), ("Main_Claims", 3, "two\r"),
        ("Main_Claims", 4, "three  é"), ("Main_Claims", 5, "four"),
        ("notes.txt", 1, "last line"), ("notes.txt", 2, "has no end"), ("other.txt", 1, "x"),
    ]
