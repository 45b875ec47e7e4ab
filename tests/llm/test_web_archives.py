"""Web archives: round trips, and ZIP directories that Python's own writer made."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from ctrkit.llm import web_archives
from ctrkit.llm.queries import archive_pages
from ctrkit.llm.web_archives import read_archives, write_archives
from ctrkit.llm.zip_members import data_offset, list_members
from ctrkit.session import scratch_path

LONG = "<p>ä</p>" * 200
# Made-up pages: copies, short copies, control characters, nulls.
PAGES = [(5, "http://a.org/x y\r\nWARC-Type: junk", LONG), (9, None, LONG), (7, "", LONG), (1, "http://b.org", "short"),
         (2, "http://b.org", "short"), (3, "http://c.org", None), (4, "http://c.org", ""), (8, "u", "\r\n\r\nWARC/1.1\r\n"),
         (None, "http://d.org", "no id"), (10, "http://é.org", "x" * 5_000_000), (11, "u", LONG + " "), (11, "u", LONG + " ")]


def expected():
    last = {}
    for page_id, _, html in PAGES:
        last[html] = max(last.get(html, -1), page_id or -1)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and last[html] != page_id
        yield (page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
               last[html] if revisit else None)


def test_pages_come_back(spark, tmp_path):
    pages = spark.createDataFrame([(*page, "mine", 0) for page in PAGES],
                                  "page_id bigint, url string, html string, path string, _id int").repartition(3)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = archive_pages(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected()))


def test_archives_end_when_full(spark, monkeypatch):
    folder = scratch_path(spark, "test-archives")
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").coalesce(1)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 1)
    records = iter([("1", b"a"), ("2", b"b")])
    _, n = web_archives._write_archive(folder_made(folder), records)
    assert n == 1 and next(records)[0] == "2"
    write_archives(pages, folder)
    rows = {row.record_id: row for row in read_archives(spark, folder).collect()}
    assert bytes(rows["9"].payload).decode() == LONG and rows["5"].payload is None
    assert rows["5"].url == "http://a.org/x%20y%0D%0AWARC-Type:%20junk" and rows["9"].url is None


def folder_made(folder):
    system, path = web_archives._file_system(folder)
    system.create_dir(path, recursive=True)
    return folder


def test_no_pages(spark):
    folder = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


@pytest.mark.parametrize("n", [3, 70_000])  # above 65,535 members the directory is a ZIP64 one
def test_zip_directories(n):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\5\6 is not the end " * 3
        for i in range(n):
            archive.writestr(f"é{i}", str(i) * 3)
        with archive.open("streamed", "w", force_zip64=True) as member:
            member.write(b"abcdef")
        archive.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    file = pa.BufferReader(buffer.getvalue())
    members = list_members(file)
    assert len(members) == n + 2
    for name, data in ((f"é{n - 1}", str(n - 1).encode() * 3), ("streamed", b"abcdef")):
        assert file.read_at(members[name].size, data_offset(file, members[name])) == data
    with pytest.raises(ValueError):
        data_offset(file, members["packed"])
    with pytest.raises(ValueError):
        list_members(pa.BufferReader(b"PK\5\6 no archive"))


def test_large_offsets():
    """A member whose place and size only the ZIP64 field can hold."""
    class Sparse(io.BytesIO):
        """Pretends that 5 GB stand before its bytes."""
        before = 5 << 30

        def tell(self):
            return super().tell() + self.before

        def seek(self, at, whence=0):
            return super().seek(at - self.before if whence == 0 else at, whence) + self.before

        def size(self):
            return self.before + len(self.getvalue())

        def read_at(self, count, offset):
            start = offset - self.before
            return bytes(min(count, max(0, -start))) + self.getvalue()[max(0, start):max(0, start + count)]

    file = Sparse()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("far", b"away")
    member = list_members(file)["far"]
    assert member.header == Sparse.before and file.read_at(member.size, data_offset(file, member)) == b"away"
