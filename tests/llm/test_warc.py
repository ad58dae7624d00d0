import base64
import gzip
import hashlib
import os
import uuid

from made_texts import ODD_TEXTS

from wayline.llm.warc import salvage, scan_archives, write_archives
from wayline.session import checkpoint_root


def archives(spark, rows):
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, size string").coalesce(1), folder)
    return folder


def test_pages_come_back_with_revisits(spark):
    long = "<p>é</p>" * 200
    pages = [(i, f"http://h/{i}\r\nX: y", t) for i, t in enumerate(ODD_TEXTS)]
    pages += [(50, "u", long), (51, None, long), (60, "u", long), (60, "u", long), (None, "u", long), (70, "u", "short"), (71, "u", "short")]
    got = scan_archives(spark, archives(spark, [(*p, "x") for p in pages])).collect()
    assert len(got) == len(pages) and all(r["record_type"] for r in got)
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    expected = sorted((str(i), len((t or "").encode()), digest(t), 60 if t == long and i != 60 else None) for i, _, t in pages)
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in got) == expected
    assert all((r["record_type"] == "revisit") == (r["refers_to"] is not None) for r in got)
    assert all(r["payload"] is None or hashlib.sha1(r["payload"]).hexdigest() == r["payload_digest"] for r in got)


def test_a_page_with_a_very_long_url_comes_back(spark):
    url = "data:text/plain," + "0123456789" * 12_000
    folder = archives(spark, [(1, url, "long", "x"), (2, "u", "short", "x")])
    got = scan_archives(spark, folder).collect()
    assert sorted((r["page_id"], r["url"], r["payload"]) for r in got) == [(1, url, b"long"), (2, "u", b"short")]
    name = next(f for f in os.listdir(folder.removeprefix("file:")) if f.startswith("part-"))
    with open(os.path.join(folder.removeprefix("file:"), name), "rb") as f:
        plain = gzip.decompress(f.read())
    assert sorted(x.payload for x in salvage(plain)) == [b"long", b"short"]


def test_records_after_damage_are_recovered(spark):
    folder = archives(spark, [(i, "u", f"page {i} " * 50, "x") for i in range(20)]).removeprefix("file:")
    name = next(os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))
    with open(name, "rb") as f:
        data = f.read()
    whole = list(salvage(data))
    assert len(whole) == 20 and all(x.fields for x in whole)
    # Bytes are damaged on purpose: inside the fourth record, then the file breaks off in the last.
    hurt = whole[3].offset + whole[3].length // 2
    broken = data[:hurt] + b"\0\0\0\0" + data[hurt + 4 : whole[-1].offset + 30]
    found = list(salvage(broken))
    gaps = [x for x in found if x.fields is None]
    assert [x.payload for x in found if x.fields] == [x.payload for i, x in enumerate(whole) if i not in (3, 19)]
    assert [(g.offset, g.length >= whole[3].length) for g in gaps[:1]] == [(whole[3].offset, True)]
    assert gaps[-1].offset == whole[-1].offset and gaps[-1].offset + gaps[-1].length == len(broken)
    plain = b"".join(gzip.decompress(data[x.offset : x.offset + x.length]) for x in whole)
    assert [x.payload for x in salvage(plain)] == [x.payload for x in whole]
    assert [x.fields for x in salvage(b"noise" + plain)][0] is None
    assert list(salvage(b"")) == []


def record(kind, block, content_type="text/plain", **fields):
    """A record as other tools write it; made up for these tests."""
    lines = [f"WARC-Type: {kind}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}", *[f"{k.replace('_', '-')}: {v}" for k, v in fields.items()]]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools():
    page = b"<p>body</p>\r\n\r\nmore"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page
    sha1 = hashlib.sha1(page)
    info = record("warcinfo", b"software: a\r\n\r\nformat: b\r\n")
    base32 = record("response", http, "application/http; msgtype=response", WARC_Payload_Digest="sha1:" + base64.b32encode(sha1.digest()).decode())
    mixed_case = record("response", http, "Application/HTTP", warc_payload_digest="SHA-1:" + sha1.hexdigest().upper()).replace(b"Content-Length: ", b"content-LENGTH:")
    unknown = record("metadata", b"m", WARC_Payload_Digest="blake9:xyz")
    wrong = record("resource", b"changed", WARC_Payload_Digest="sha1:" + sha1.hexdigest())
    sound = [b"software: a\r\n\r\nformat: b\r\n", page, page, b"m"]
    assert [f.payload for f in salvage(info + base32 + mixed_case + unknown)] == sound
    # Several records in one gzip member, one of them damaged on purpose.
    shared = gzip.compress(info + base32 + wrong + mixed_case + unknown)
    found = list(salvage(shared + gzip.compress(info)))
    assert [f.payload for f in found if f.fields] == [*sound, sound[0]]
    assert [(f.offset, f.length) for f in found if not f.fields] == [(0, len(shared))]
    assert found[-1].offset == len(shared)
