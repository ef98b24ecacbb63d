"""Text lines, packed binary records and Avro trees: fixed cases and round trips."""

import os
import struct

import pytest
from tessera.sinks.packed import pack_points, write_payload_files
from tessera.sources.packed import audit_packed_files, decode_records, import_packed_points, read_packed_tree
from tessera.sources.text_points import parse_point_lines, read_text_lines, read_text_points


def test_text_lines_fixed_cases(spark):
    # Made-up upload lines for the test, one per kind of good and bad line.
    lines = [
        "1.5;2.5", " 3 ; 4 ", "5;6;7", "bad;1", "8", "", "﻿-1e1;+2.", "lat;lon", "1,5;2", "NaN;1",
        "91;0", "0;-180.5", "\t45\r;\t-7\r", ".5;-.25", "1;",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: (r.latitude, r.longitude, r.reject_reason) for r in parse_point_lines(df).collect()}
    assert got[0] == (1.5, 2.5, None)
    assert got[1] == (3.0, 4.0, None)
    assert got[2] == (5.0, 6.0, None)
    assert got[3] == (None, None, "not_a_number")
    assert got[4] == (None, None, "missing_field")
    assert got[5] == (None, None, "missing_field")
    assert got[6] == (-10.0, 2.0, None)
    assert got[7][2] == "not_a_number"
    assert got[8][2] == "not_a_number"
    assert got[9][2] == "not_a_number"
    assert got[10][2] == "out_of_range" and got[11][2] == "out_of_range"
    assert got[12] == (45.0, -7.0, None)
    assert got[13] == (0.5, -0.25, None)
    assert got[14][2] == "missing_field"


def test_text_files_read_with_line_numbers(spark, scratch):
    os.makedirs(f"{scratch}/drop/2026-03-06")
    with open(f"{scratch}/drop/2026-03-06/points-a.txt", "w") as fh:
        fh.write("lat;lon\n1;2\n3;4\n")
    lines = read_text_lines(spark, f"{scratch}/drop/*/*.txt")
    rows = sorted((r.line_no, r.line) for r in lines.collect())
    assert rows[:3] == [(1, "lat;lon"), (2, "1;2"), (3, "3;4")]


def test_packed_point_bytes(spark):
    pts = spark.createDataFrame([("k", 1, 1.5, -2.25)], "g string, t long, latitude double, longitude double")
    payload = pack_points(pts, ["g"], ["t"]).collect()[0].payload
    assert bytes(payload).hex() == "000000000000f83f00000000000002c0"


def test_partial_and_empty_files(spark):
    # Made-up packed files for the test: two records and a 3-byte tail, and an empty file.
    rec = struct.pack("<dd", 1.0, 2.0)
    files = spark.createDataFrame(
        [("store/s000000/26/03.01.00/a.bin", rec * 2 + b"\x01\x02\x03"), ("store/s000000/26/03.01.00/_y.bin", b"")],
        "path string, content binary",
    )
    recs = decode_records(files).collect()
    assert sorted((r.path, r.record_no, r.latitude, r.longitude) for r in recs) == [
        ("store/s000000/26/03.01.00/a.bin", 0, 1.0, 2.0),
        ("store/s000000/26/03.01.00/a.bin", 1, 1.0, 2.0),
    ]
    audit = {r.path: r for r in audit_packed_files(files).collect()}
    a = audit["store/s000000/26/03.01.00/a.bin"]
    assert (a.records, a.tail_bytes, a.invalid_points) == (2, 3, 0)
    e = audit["store/s000000/26/03.01.00/_y.bin"]
    assert (e.records, e.tail_bytes, e.first_tile_matches) == (0, 0, None)


def _python_decode(content):
    n = len(content) // 16
    return [struct.unpack_from("<dd", content, 16 * i) for i in range(n)]


def test_packed_import_matches_python_decoder(spark, sf01):
    files = spark.read.parquet(f"{sf01}/packed_files.parquet").select("path", "content")
    want = sorted(
        (r.path, i, repr(lat), repr(lon))
        for r in files.collect() for i, (lat, lon) in enumerate(_python_decode(bytes(r.content)))
    )
    got = sorted((r.path, r.record_no, repr(r.latitude), repr(r.longitude)) for r in import_packed_points(files).collect())
    assert got == want


def test_files_starting_with_underscore_are_read(spark, scratch):
    root = f"{scratch}/tree"
    os.makedirs(f"{root}/s000000/26/03.01.00")
    with open(f"{root}/s000000/26/03.01.00/_y.bin", "wb") as fh:
        fh.write(struct.pack("<dd", 0.001, 0.001))
    got = read_packed_tree(spark, root).collect()
    assert len(got) == 1 and got[0].path.endswith("_y.bin")


def test_read_text_points_from_files(spark, scratch):
    os.makedirs(f"{scratch}/drop")
    with open(f"{scratch}/drop/points-b.txt", "w") as fh:
        fh.write("1.5;2.5\nbad;1\n3;4;5\n")
    pts = sorted((r.line_no, r.latitude, r.longitude, r.reject_reason) for r in read_text_points(spark, f"{scratch}/drop").collect())
    assert pts == [(1, 1.5, 2.5, None), (2, None, None, "not_a_number"), (3, 3.0, 4.0, None)]


def _valid(lat, lon):
    return -90 <= lat <= 90 and -180 <= lon <= 180


def test_plain_layout_paths(spark):
    # Made-up path in the plain layout for the test.
    files = spark.createDataFrame(
        [("tiles/s000000/2026/3.1.8/dev-1.bin", struct.pack("<dd", 0.0001, 0.0001))], "path string, content binary"
    )
    r = import_packed_points(files, layout="plain").collect()[0]
    assert (r.path_tile, r.year, r.month, r.day, r.hour, r.file_name, r.tile_matches) == ("s000000", 2026, 3, 1, 8, "dev-1", True)


def test_readers_check_the_struct_name(spark, sf001):
    from tessera.sources.signals import read_device_feed, read_signals

    with pytest.raises(ValueError):
        read_signals(spark, f"{sf001}/device_feed.parquet", "group")
    with pytest.raises(ValueError):
        read_device_feed(spark, f"{sf001}/signal_raw.parquet")
    assert read_signals(spark, f"{sf001}/device_feed.parquet", "geo_location").count() > 0
