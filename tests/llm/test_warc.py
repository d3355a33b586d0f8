"""Tests for WARC round trips and recovery from corruption. All pages and corruptions are synthetic."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtrail.llm.warc import read_archives, write_archives
from rowtrail.llm.warc_format import Gap, Record, gzip_record, scan
from tests.llm.corpora import random_words, table, join_words
from tests.support.compare import assert_same_rows, collect_rows

BLOCKS = [
    join_words(random_words(seed, 40)).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for seed in range(5)
]
MEMBERS = [gzip_record({"WARC-Type": "resource"}, block, 6) for block in BLOCKS]


def scan_entries(data, max_bytes=1 << 20):
    return list(scan(io.BytesIO(data), max_bytes))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.tuples(*[st.booleans()] * 5),
    st.integers(0, 4),
    st.floats(0, 1),
    st.binary(max_size=40),
    st.data(),
)
def test_scan_isolates_corrupt_record_and_covers_every_byte(
    plain_flags, bad_index, relative_offset, noise, data
):
    records = [
        gzip.decompress(member) if is_plain else member
        for member, is_plain in zip(MEMBERS, plain_flags)
    ]
    start = int(relative_offset * len(records[bad_index]))
    records[bad_index] = (
        records[bad_index][:start]
        + noise
        + records[bad_index][start + data.draw(st.integers(0, 500)) :]
    )
    entries = scan_entries(b"".join(records))
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    assert recovered in (BLOCKS, BLOCKS[:bad_index] + BLOCKS[bad_index + 1 :])
    bounds = list(accumulate((entry.length for entry in entries), initial=0))
    assert bounds == [*(entry.offset for entry in entries), sum(map(len, records))]
    step = data.draw(st.integers(20, 900))
    file = io.BytesIO(b"".join(records))
    assert [
        entry
        for pos in range(0, bounds[-1], step)
        for entry in scan(file, 1 << 20, pos, pos + step)
    ] == entries


def test_version_line_in_truncated_record_does_not_consume_next_member():
    gap, *records = scan_entries(
        gzip.decompress(MEMBERS[1])[:-4] + MEMBERS[2] + gzip.decompress(MEMBERS[3])
    )
    assert isinstance(gap, Gap) and [record.block for record in records] == BLOCKS[2:4]


def test_reads_third_party_records_and_validates_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nWARC-Block-Digest: sha1:%b\r\n"
        % digest
    )
    record += b"Content-Length: 4\r\n\r\nbody\r\n\r\n"
    first, second, gap = scan_entries(
        gzip.compress(record * 2) + record.replace(b"body", b"bodY") + bytes(40_000)
    )
    assert (first.headers["note"], second.block, gap.damage) == (
        "a b",
        b"body",
        "block digest differs",
    )
    assert scan_entries(MEMBERS[0], max_bytes=10) == [
        Gap(0, len(MEMBERS[0]), "record is too large")
    ]


def get_record_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize("victim", [0, 2, 4])
@pytest.mark.parametrize(
    "damage", [(b"sha256:", b"sha256:0"), (b"WARC-Type:", b"WARC Type")]
)
def test_scan_isolates_corrupt_record_in_single_member_gzip(victim, damage):
    records = [gzip.decompress(member) for member in MEMBERS]
    # Inject synthetic corruption into one record.
    records[victim] = records[victim].replace(*damage)
    entries = scan_entries(gzip.compress(b"".join(records)))
    assert get_record_blocks(entries) == BLOCKS[:victim] + BLOCKS[victim + 1 :]
    assert len(entries) == 5 and isinstance(entries[victim], Gap)


def test_gzip_member_can_exceed_max_record_size():
    record = gzip.decompress(gzip_record({"WARC-Type": "resource"}, bytes(1 << 20), 1))
    entries = scan_entries(gzip.compress(record * 40, 1))
    assert len(entries) == 40 and get_record_blocks(entries) == [bytes(1 << 20)] * 40


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [0, 2])
def test_truncated_member_yields_each_complete_record_once(level, following):
    data = gzip.compress(b"".join(map(gzip.decompress, MEMBERS)), level)[
        :-60
    ] + b"".join(MEMBERS[:following])
    entries = scan_entries(data)
    assert get_record_blocks(entries) == BLOCKS[:4] + BLOCKS[:following] and isinstance(
        entries[4], Gap
    )
    range_scans = (
        scan(io.BytesIO(data), 1 << 20, pos, pos + 97)
        for pos in range(0, len(data), 97)
    )
    assert (
        not level
        or [entry for entries_in_range in range_scans for entry in entries_in_range]
        == entries
    )


def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, either_join
):
    shared = "é" * 50
    short = "x" * 99
    long = join_words(random_words(1, 300_000))
    pages = [
        (5, "u", shared),
        (None, "u", shared),
        (-2, None, shared),
        (-2, None, shared),
        (3, "a\r\nb c", short),
    ]
    pages += [(4, "", short), (6, "u", None), (7, "u", ""), (8, "u", long)]
    folder = str(tmp_path / "an archive")
    assert sum(
        row["n_records"]
        for row in collect_rows(write_archives(table(spark, "pages", pages), folder))
    ) == len(pages)
    result = read_archives(spark, folder)
    canonical_ids = {5: -2, None: -2}
    expected = [
        (page_id, (html or "").encode(), canonical_ids.get(page_id))
        for page_id, _, html in pages
    ]
    assert_same_rows(result.pages(), expected, ["page_id", "payload", "refers_to"])
    stored_df = result.records.filter("page_id IN (3, 5)").select(
        "url", "payload_bytes"
    )
    assert_same_rows(stored_df, [("a%0D%0Ab%20c", 99), ("u", 0)])
    assert result.gaps.isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", pages), folder)


def test_corrupt_archive_returns_later_records_and_reports_gap(spark, tmp_path, caplog):
    pages = [(i, "u", join_words(random_words(i % 9, 60))) for i in range(10)]
    write_archives(table(spark, "pages", pages).coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:100] + file.read_bytes()[130:])
    result = read_archives(spark, str(tmp_path))
    expected = [
        (page_id, html.encode() if page_id < 9 else None)
        for page_id, _, html in pages[1:]
    ]
    assert_same_rows(result.pages(), expected, ["page_id", "payload"])
    assert_same_rows(
        result.gaps,
        [(0, result.records.agg({"offset": "min"}).first()[0])],
        ["offset", "length"],
    )
    assert "quarantined 1 damaged" in caplog.text


@pytest.mark.parametrize("range_bytes", [97, 1000])
def test_range_reads_match_full_scan_with_nested_archive(
    spark, tmp_path, either_join, range_bytes
):
    wrapper = gzip.decompress(
        gzip_record({"WARC-Type": "resource"}, b"".join(MEMBERS), 6)
    )
    archive = b"".join(
        [
            b"junk",
            MEMBERS[0],
            wrapper,
            bytes(2500),
            MEMBERS[1][:-9],
            wrapper,
            *MEMBERS,
            b"junk",
        ]
    )
    (tmp_path / "large.warc").write_bytes(archive)
    (tmp_path / "empty.warc").write_bytes(b"")
    result = read_archives(spark, str(tmp_path), range_bytes=range_bytes)
    expected = scan_entries(archive)
    records = [
        (entry.offset, entry.block) for entry in expected if isinstance(entry, Record)
    ]
    gaps = [tuple(entry) for entry in expected if isinstance(entry, Gap)]
    assert (len(records), len(gaps)) == (8, 3)
    assert_same_rows(result.records, records, ["offset", "payload"])
    assert_same_rows(result.gaps, gaps, ["offset", "length", "damage"])


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    assert write_archives(table(spark, "pages", []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).pages().isEmpty()
