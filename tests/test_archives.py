"""Archives and encodings are read in pieces, on small made-up files."""

import io
import tracemalloc
import zipfile

import pytest

from dongflow.sources import archives
from dongflow.sources.encodings import first_fitting


def test_members_are_matched_by_header(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr("a.csv", '﻿x,y\n1,"line\nbreak"\n,""\n')
        archive.writestr("sub/B.CSV", "z,y,x\n9,가,3\n")
        archive.writestr("notes.txt", "x")
    with zipfile.ZipFile(tmp_path / "none.zip", "w"):
        pass
    found = archives.read_zipped_csv(spark, str(tmp_path), ["x", "y"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("1", "line\nbreak"), (None, ""), ("3", "가")], key=str)
    with pytest.raises(Exception, match="header missing"):
        archives.read_zipped_csv(spark, str(tmp_path), ["z"]).collect()


def test_memory_stays_flat_on_a_large_member(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK", 1 << 16)
    line = ("word," * 20)[:-1] + "\n"
    with zipfile.ZipFile(tmp_path / "large.zip", "w", zipfile.ZIP_DEFLATED) as archive, archive.open("m.csv", "w") as member:
        member.write(",".join(f"c{i}" for i in range(20)).encode() + b"\n")
        for _ in range(400):
            member.write(line.encode() * 1000)
    with zipfile.ZipFile(tmp_path / "large.zip") as archive:
        size = archive.getinfo("m.csv").file_size
        tracemalloc.start()
        rows = sum(batch.num_rows for batch in archives.read_member(lambda: archive.open("m.csv"), ["c3"], "m"))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert rows == 400_000 and peak < size / 10


@pytest.mark.parametrize("encoding, expected", [("utf-8", "utf-8"), ("utf-8-sig", "utf-8-sig"), ("cp949", "cp949")])
def test_characters_cut_between_pieces(encoding, expected):
    data = io.BytesIO("역,명동·가나다똠\n".encode(encoding))
    assert first_fitting(iter(lambda: data.read(1), b"")) == expected


def test_no_encoding_fits():
    assert first_fitting([b"abc\xff", b"\xff"]) is None
    assert first_fitting(["역".encode()[:2]]) is None
    assert first_fitting([]) == "utf-8"
