"""CSV ingestion tests using Python's csv module as a reference and synthetic malformed files."""

import csv
import io
from itertools import product
from adrank.operators.ranking import union_rankings
from adrank.plans.ingest import ingest_uploads
from adrank.queries.audits import resent_uploads
from adrank.schemas import FEED_COLUMNS
from tests.comparing import assert_rows_equal


def reference_parse_upload(file_id, feed, body):
    rejected = [(file_id, feed, True, None, None, None, None)]
    if feed not in FEED_COLUMNS or body is None:
        return rejected
    try:
        reader = csv.reader(
            io.StringIO(body.removeprefix("\ufeff"), newline=""), strict=True
        )
        header, *records = [line for line in reader if line] or [[]]
    except csv.Error:
        return rejected
    if set(FEED_COLUMNS[feed]) - set(header) or any(
        len(r) > len(header) for r in records
    ):
        return rejected

    def get_field(record, name):
        padded = record + [""] * len(header)
        return (
            padded[header.index(name)] or None if name in FEED_COLUMNS[feed] else None
        )

    columns = FEED_COLUMNS["ads_views"]
    return [
        (file_id, feed, False, *(get_field(record, name) for name in columns))
        for record in records
    ]


def test_parses_valid_csv_edge_cases(given, tmp_path):
    bodies = [
        "advertiser_id",
        '\ufeff"advertiser_id"\r\n\r\n007\r\n""\r\n \r\nNA\r\nNA',
        '\n\nx,advertiser_id,advertiser_id\n1," a,""b""\r\n\nc ",3\n2\n,\n',
        'advertiser_id\n""""\n"\\"\n\U0001f9e6\n"\U0001f9e6"\n',
        'advertiser_id\n"' + 'ab""' * 30_000 + '"\n',
        "advertiser_id,other\n" + 'a,"b"\n' * 30_000,
    ]
    uploads = [(file_id, "advertisers", body) for file_id, body in enumerate(bodies)]
    ingested = ingest_uploads(given(csv_uploads=uploads).csv_uploads, str(tmp_path))
    assert ingested.quarantine.isEmpty()
    assert ingested.feeds["advertisers"].columns == ["file_id", "advertiser_id"]
    assert_rows_equal(
        ingested.receipt(),
        [row for upload in uploads for row in reference_parse_upload(*upload)],
    )


def test_quarantines_entire_invalid_file_with_reason(given, tmp_path):
    invalid_files = [
        ("basket_adds", "unknown_feed", "advertiser_id\na\n"),
        (None, "unknown_feed", "advertiser_id\na\n"),
        ("advertisers", "no_body", None),
        ("advertisers", "missing_column", ""),
        ("advertisers", "missing_column", "advertiser_id \na\n"),
        ("product_views", "missing_column", "advertiser_id,product_id,Date\na,p,d\n"),
        ("advertisers", "broken_quoting", 'advertiser_id\na\n"open\n'),
        ("advertisers", "broken_quoting", 'advertiser_id\n"a"b\n'),
        ("advertisers", "broken_quoting", 'advertiser_id\na"b"\n'),
        ("advertisers", "broken_quoting", "advertiser_id\na\rb\n"),
        ("advertisers", "too_many_fields", "advertiser_id\na\nb,\n"),
    ]
    uploads = [
        (file_id, feed, body) for file_id, (feed, _, body) in enumerate(invalid_files)
    ]
    ingested = ingest_uploads(given(csv_uploads=uploads).csv_uploads, str(tmp_path))
    assert_rows_equal(ingested.quarantine.drop("file_id"), invalid_files)
    assert all(df.isEmpty() for df in ingested.feeds.values())


def is_rfc4180_compliant(body):
    """Check RFC 4180 with a state machine, as csv.reader accepts stray quotes and bare CRs."""
    transitions = {
        "start": {
            '"': "quoted",
            ",": "start",
            "\n": "start",
            "\r": "return",
            "a": "plain",
        },
        "plain": {",": "start", "\n": "start", "\r": "return", "a": "plain"},
        "quoted": {
            '"': "closed",
            ",": "quoted",
            "\n": "quoted",
            "\r": "quoted",
            "a": "quoted",
        },
        "closed": {'"': "quoted", ",": "start", "\n": "start", "\r": "return"},
        "return": {"\n": "start"},
        "broken": {},
    }
    state = "start"
    for character in body:
        state = transitions[state].get(character, "broken")
    return state in ("start", "plain", "closed")


def test_matches_reference_parser_on_all_short_inputs(given, tmp_path):
    texts = [
        "".join(text) for size in range(7) for text in product('a",\n\r', repeat=size)
    ]
    uploads, expected = [], []
    for file_id, text in enumerate(texts):
        body = "product_id,date,advertiser_id\n" + text
        uploads.append((file_id, "product_views", body))
        valid_body = body if is_rfc4180_compliant(text) else None
        expected += reference_parse_upload(file_id, "product_views", valid_body)
    ingested = ingest_uploads(given(csv_uploads=uploads).csv_uploads, str(tmp_path))
    assert_rows_equal(ingested.receipt(), expected)


def test_detects_duplicate_uploads_by_feed_and_body(given):
    files = [
        ("a", "x"),
        ("b", "x"),
        ("a", "x\n"),
        ("a", "x"),
        ("a", None),
        ("a", None),
        ("a", "x"),
    ]
    tables = given(csv_uploads=[(file_id, *file) for file_id, file in enumerate(files)])
    assert_rows_equal(
        resent_uploads(tables.spark, tables.folder), [(3, "a", 0), (6, "a", 0)]
    )


def test_repeated_ingest_upserts_by_file_id(spark, given, tmp_path):
    first = [
        (1, "advertisers", "advertiser_id\na"),
        (2, "advertisers", "id\nb"),
        (3, "other", ""),
    ]
    second = [
        (2, "advertisers", "advertiser_id\nb"),
        (4, "advertisers", "advertiser_id\nc"),
    ]
    for files in (first, second, second):
        ingest_uploads(given(csv_uploads=files).csv_uploads, str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "advertisers")).select(
        "file_id", "advertiser_id"
    )
    assert_rows_equal(accepted, [(1, "a"), (2, "b"), (4, "c")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("file_id"), [(3,)]
    )
