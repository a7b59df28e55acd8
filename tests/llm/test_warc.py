"""WARC archives: written and read back, with conditions applied to headers only."""

import base64
import glob
import gzip
import hashlib
import os

import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from tessella.llm import warc

# Made-up payloads, one of which looks like a record of its own.
PAYLOADS = [b"", b"<p>\xc3\xa9</p>", b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", b"x" * 300_000, b"\x00\xff"]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture()
def archives(spark, tmp_out):
    warc.register(spark)
    rows = [(f"urn:n:{k}", "revisit" if k == 4 else "response", f"http://a/{k}\r\nX: y", "urn:n:0" if k == 4 else None, p) for k, p in enumerate(PAYLOADS)]
    rows.append(("urn:n:9", "resource", None, None, b"plain"))
    frame = spark.createDataFrame(rows, "warc_record_id string, warc_type string, warc_target_uri string, warc_refers_to string, payload binary")
    frame.repartition(2).write.format("warc").mode("append").save(f"{tmp_out}/a")
    return f"{tmp_out}/a"


def test_records_come_back(spark, archives):
    read = spark.read.format("warc").load(archives)
    got = {r.warc_record_id: r for r in read.where("warc_type <> 'warcinfo'").collect()}
    assert len(got) == 6
    for k, payload in enumerate(PAYLOADS):
        r = got[f"urn:n:{k}"]
        assert (r.payload_length, r.payload_digest, r.warc_payload_digest) == (len(payload), sha1(payload), "sha1:" + sha1(payload))
        assert r.payload == (None if k == 4 else payload)
        assert r.warc_target_uri == f"http://a/{k}%0D%0AX: y"
    assert got["urn:n:4"].warc_refers_to == "urn:n:0" and got["urn:n:9"].payload == b"plain"
    assert not [n for n in os.listdir(archives) if n.startswith("_")]  # no staging folder stays


def test_conditions_reach_the_reader(spark, archives):
    read = spark.read.format("warc").schema("warc_type string, warc_record_id string, payload binary").load(archives)
    assert read.where("warc_type = 'resource'").select("warc_record_id").collect() == [("urn:n:9",)]
    assert read.where("warc_record_id in ('urn:n:1', 'urn:n:2') and warc_type = 'response'").count() == 2
    assert read.where("warc_record_id like 'urn:n%' and length(payload) = 5").count() == 1
    assert read.where("warc_type <> 'response'").count() >= 3
    reader = warc.WarcReader(archives, read.schema)
    assert list(reader.pushFilters([warc.ds.EqualTo(("warc_type",), "revisit"), warc.ds.EqualTo(("payload",), b"")])) == [warc.ds.EqualTo(("payload",), b"")]
    assert [name for name, _ in reader.tests] == ["warc-type"]


@pytest.mark.parametrize("name", ["own", "plain", "members", "mixed"])
def test_unwanted_bodies_are_passed_over(archives, name, tmp_out):
    parts = [open(f, "rb").read() for f in sorted(glob.glob(f"{archives}/*.gz"))]
    text = b"".join(map(gzip.decompress, parts))  # the members are valid gzip data
    data = {"own": b"".join(parts), "plain": text, "members": gzip.compress(text[:1000]) + gzip.compress(text[1000:]), "mixed": parts[0] + gzip.compress(gzip.decompress(b"".join(parts[1:])))}[name]
    path = f"{tmp_out}/{name}"
    with open(path, "wb") as f:
        f.write(data)
    with pyarrow.fs.LocalFileSystem().open_input_file(path) as f:
        found = [(h["warc-record-id"], body() if h["warc-type"] == "resource" else None) for h, body in warc.read_records(f)]
    assert sorted(x for x in found if x[0].startswith("urn")) == [("urn:n:0", None), ("urn:n:1", None), ("urn:n:2", None), ("urn:n:3", None), ("urn:n:4", None), ("urn:n:9", b"plain")]


def test_revisits_refer_to_the_largest_key(spark):
    pages = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a"), (6, "a"), (None, "a")], "page_id long, html string")
    assert sorted(map(tuple, warc.find_revisits(pages, "page_id", "html").collect())) == [(1, 6), (3, 6), (4, 5)]
    assert sorted(map(tuple, warc.find_revisits(pages, "page_id", "html", 1).collect())) == [(1, 6), (3, 6)]


def test_an_empty_table_gives_an_empty_archive(spark, tmp_out):
    warc.register(spark)
    empty = spark.createDataFrame([], "warc_record_id string, warc_type string, payload binary")
    empty.write.format("warc").mode("append").save(f"{tmp_out}/e")
    assert spark.read.format("warc").load(f"{tmp_out}/e").count() == 0
