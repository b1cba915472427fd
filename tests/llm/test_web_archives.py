"""Web archives: ZIP directories against the standard library's, and round trips of pages."""

import base64
import hashlib
import io
import zipfile

import pytest

from tidewatch.llm import web_archives
from tidewatch.llm.shared import shared_folder
from tidewatch.llm.zip_members import content_place, members


def packed(files, comment=b"", **how):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", **how) as package:
        package.comment = comment
        for name, data in files.items():
            package.writestr(name, data)
    return out.getvalue()


def read_members(data):
    read = lambda at, size: data[at:at + size]
    return {m.name: data[(at := content_place(read, m)):at + m.size] for m in members(read, len(data))}


@pytest.mark.parametrize("limit", [None, 10])
def test_members_of_a_zip_file(monkeypatch, limit):
    if limit:  # sizes and places over the limit go to ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    files = {"a.txt": b"one" * 9, "naïve/b": b"", "c": b"PK\5\6" * 30}
    assert read_members(packed(files)) == files
    assert read_members(packed(files, comment=b"PK\5\6 in a comment of thirty bytes")) == files
    assert read_members(packed({})) == {}


def test_directory_with_more_members_than_16_bits_count():
    files = {str(i): b"" for i in range(70_000)}
    data = packed(files)
    assert len(members(lambda at, size: data[at:at + size], len(data))) == 70_000


def test_compressed_members_and_other_files_are_refused():
    data = packed({"a": b"x" * 99}, compression=zipfile.ZIP_DEFLATED)
    with pytest.raises(ValueError, match="compressed"):
        read_members(data)
    with pytest.raises(ValueError, match="not a ZIP"):
        read_members(b"x" * 500)


#: Pages invented for the test.
PAGES = [(1, "http://a.example/x?q=1", "<p>same</p>"), (5, "http://b.example/ y\r\nZ", "<p>same</p>"),
         (3, None, "<p>same</p>"), (2, "http://[bad", "<p>Ünïcode \r\n\r\n WARC/1.1</p>"), (7, "u", None), (4, "u", ""),
         (9, "u", "x" * (5 << 20)), (None, "u", "<p>same</p>"), (None, "u", "alone"), (8, "u", "twice"), (8, "u", "twice")]


def written(spark, rows, **how):
    pages = spark.createDataFrame([(*row, "o") for row in rows], "page_id long, url string, html string, payload string")
    return web_archives.write_archives(pages.repartition(3), shared_folder(spark, "archives"), **how)


def test_round_trip(spark):
    archives = written(spark, PAGES)
    assert sum(r.records for r in archives.collect()) == len(PAGES)
    found = web_archives.read_archives(archives).collect()
    newest = {"<p>same</p>": 5, "": 7}
    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        refers = newest.get(html or "", page)
        refers = None if refers == page else refers
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page or 0, len(payload), digest, "revisit" if refers else "response", refers or 0,
                     b"" if refers else payload))
    rows = [(r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, bytes(r.payload or b""))
            for r in found]
    assert sorted(rows) == sorted(want)
    assert {r.url for r in found if r.page_id in (1, 3, 5)} == {"http://a.example/x?q=1", "about:blank",
                                                               "http://b.example/%20y%0D%0AZ"}


def test_archives_roll_over_and_short_payloads_are_not_revisited(spark):
    archives = written(spark, PAGES, least=8, most=1)
    assert [r.records for r in archives.collect()] == [1] * len(PAGES)
    found = {r.page_id: r for r in web_archives.read_archives(archives, payloads=False).collect() if r.page_id}
    assert found[4].record_type == found[7].record_type == "response" and found[1].refers_to == 5
    assert found[9].payload is None and found[9].payload_bytes == 5 << 20


def test_no_pages(spark):
    archives = written(spark, [])
    assert archives.count() == web_archives.read_archives(archives).count() == 0
