import hashlib
import random
import re
import struct

import pytest
import zstandard

from daybars.llm.warc import read_warc, write_warc
from daybars.operators import skew
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose, table, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
COLUMNS = (
    "page_id",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "payload",
)


def generate_pages(count: int) -> list[tuple]:
    rng = random.Random(4)
    return [
        (page_id, f"https://example.org/{page_id}", f"<p>{prose(rng, 40)}</p>")
        for page_id in range(count)
    ]


def make_expected_record(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    record_type, stored_payload = (
        ("response", payload) if refers_to is None else ("revisit", None)
    )
    return (
        page_id,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        stored_payload,
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_edge_case_pages_round_trip_with_revisit_records(
    spark, like_a_cluster, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 500
    small_html = "e" * 999
    tied_html = "t" * 2000
    # Synthetic page and URL content that attempts to inject WARC record headers.
    injection = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    cases = [
        *((page_id, large_html, 103) for page_id in (101, 102, None)),
        *(
            (page_id, html, None)
            for page_id, html in [
                (103, large_html),
                (104, small_html),
                (105, small_html),
                (106, None),
            ]
        ),
        (107, "", None),
        *(
            (page_id, html, None)
            for page_id, html in [
                (108, injection),
                (109, "浦" * 10**6),
                (111, tied_html),
                (111, tied_html),
            ]
        ),
        (110, tied_html, 111),
        *((page_id, html, None) for page_id, _, html in generate_pages(40)),
    ]
    urls = {101: None, 108: f"http://example.org/ä b{injection}"}
    rows = [
        (page_id, urls.get(page_id, "http://example.org/"), html)
        for page_id, html, _ in cases
    ]
    write_warc(with_clashing_columns(table(spark, rows, SCHEMA)), str(tmp_path))
    stored = read_warc(spark, str(tmp_path)).toArrow()
    assert_rows_equal(
        stored.select(COLUMNS), [make_expected_record(*case) for case in cases]
    )
    assert "about:blank" in stored["url"].to_pylist()


def test_file_has_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    (name,) = write_warc(
        table(spark, generate_pages(300), SCHEMA).coalesce(1), str(tmp_path)
    )
    content = (tmp_path / name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    remaining = content[8 + size :]
    assert magic == 0x184D2A5D and dictionary.dict_id()

    compressed_bytes, records = len(remaining), []
    while remaining:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == 301 and b"WARC-Type: warcinfo" in records[0]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert compressed_bytes < 0.7 * sum(
        len(zstandard.compress(record)) for record in records
    )


def read_compression_dictionary(path) -> bytes:
    magic, size = struct.unpack_from("<II", path.read_bytes())
    assert magic == 0x184D2A5D
    return path.read_bytes()[8 : 8 + size]


def test_dictionary_includes_footer_only_when_pages_fit_in_sample(spark, tmp_path):
    rng = random.Random(1)
    footer = (
        "<footer>All pages of this made-up site end with the very same words.</footer>"
    )
    pages = table(
        spark,
        [(page_id, None, prose(rng, 1500) + footer) for page_id in range(4)],
        SCHEMA,
    ).coalesce(1)
    for sample_bytes, expect_footer in ((10**6, True), (10_000, False)):
        (name,) = write_warc(
            pages, str(tmp_path / str(sample_bytes)), sample_bytes=sample_bytes
        )
        assert (
            footer.encode()
            in read_compression_dictionary(tmp_path / str(sample_bytes) / name)
        ) == expect_footer


def test_single_record_has_dictionary_and_empty_input_writes_no_file(spark, tmp_path):
    for count in (0, 1):
        output_dir = str(tmp_path / str(count))
        names = write_warc(table(spark, generate_pages(count), SCHEMA), output_dir)
        assert len(names) == count and read_warc(spark, output_dir).count() == count
    assert zstandard.ZstdCompressionDict(
        read_compression_dictionary(tmp_path / "1" / names[0])
    ).dict_id()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], SCHEMA), output_dir)


def test_truncated_file_raises(spark, tmp_path):
    (name,) = write_warc(
        table(spark, generate_pages(20), SCHEMA).coalesce(1), str(tmp_path)
    )
    (tmp_path / name).write_bytes((tmp_path / name).read_bytes()[:-30])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_task_attempt_leaves_no_partial_files(spark, tmp_path, dying_once):
    names = write_warc(
        dying_once(table(spark, generate_pages(60), SCHEMA).coalesce(1)), str(tmp_path)
    )
    assert_rows_equal(read_warc(spark, str(tmp_path)).select("page_id"), zip(range(60)))
    assert [path.name for path in tmp_path.glob("part-*")] == names


def read_warc_headers(path) -> list[dict[str, str]]:
    dictionary = read_compression_dictionary(path)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    text = (
        decompressor.stream_reader(
            path.read_bytes()[8 + len(dictionary) :], read_across_frames=True
        )
        .read()
        .decode()
    )
    return [
        dict(re.findall(r"WARC-([\w-]+): (.*)\r", record))
        for record in text.split("WARC/1.1\r\n")[1:]
    ]


def test_duplicate_rows_get_unique_record_ids_and_revisits_reference_responses(
    spark, tmp_path
):
    html_a, html_b = "o" * 1000, "t" * 1000
    pages = [
        (1, html_a),
        (1, html_a),
        (2, html_a),
        (3, html_b),
        (4, html_b),
        (4, html_b),
        (5, "small"),
        (5, "small"),
    ]
    names = write_warc(
        table(
            spark, [(page_id, None, html) for page_id, html in pages], SCHEMA
        ).repartition(3),
        str(tmp_path),
    )
    records = [
        headers for name in names for headers in read_warc_headers(tmp_path / name)
    ]
    record_to_page_id = {
        headers["Record-ID"]: headers.get("Page-ID") for headers in records
    }
    assert len(record_to_page_id) == len(pages) + len(names)
    revisits = [headers for headers in records if headers["Type"] == "revisit"]
    references = [
        (
            headers["Page-ID"],
            headers["Refers-To-Page-ID"],
            record_to_page_id.get(headers.get("Refers-To")),
        )
        for headers in revisits
    ]
    assert sorted(references) == [("1", "2", "2"), ("1", "2", "2"), ("3", "4", None)]
