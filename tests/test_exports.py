"""Search-API pages: decoding, CSV records, time typing, page selection and completeness."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from eventrecon.sources import export_pages as X

PAGE_SCHEMA = (
    "request_id string, slice_start timestamp, slice_end timestamp, page_offset int, page_size int, "
    "fetched_at timestamp, http_status int, content_type string, body binary"
)
S0 = dt.datetime(2026, 2, 20, 0, 0)
S1 = dt.datetime(2026, 2, 20, 6, 0)

# Made-up response bodies: quoted commas, doubled quotes, a quoted line break, outer spaces,
# NA words, an invalid UTF-8 byte, a header with other names, and an unparsable time.
BODY_A = (
    b'ts,node,msg\r\n'
    b'2026-02-20T05:00:00.500Z,lg-n01,"a, b ""c"""\r\n'
    b'2026-02-20T06:00:00.000+02:00,NA,"line1\r\nline2"\r\n'
    b'2026-02-20 03:00:00, lg-n02 ,  spaced  \r\n'
    b'bad,lg-n03,bad \xff byte\r\n'
)
BODY_HEADER_ONLY = b"timestamp,source,message\r\n"
BODY_ERROR = b"<html>500</html>"


def brute_records(body):
    text = body.decode("utf-8", errors="replace")
    recs = list(csv.reader(io.StringIO(text, newline="")))[1:]
    na = {"", "null", "None", "NA", "nan", "N/A"}
    return [tuple(None if f in na else f for f in (r + [None] * 3)[:3]) for r in recs]


def pages(spark):
    rows = [
        ("r1", S0, S1, 0, 1000, dt.datetime(2026, 2, 20, 7), 500, "text/html", BODY_ERROR),
        ("r2", S0, S1, 0, 1000, dt.datetime(2026, 2, 20, 8), 200, "text/csv", BODY_A),
        ("r3", S0, S1, 0, 1000, dt.datetime(2026, 2, 20, 9), 200, "text/csv", BODY_A),
        ("r4", S1, S1 + dt.timedelta(hours=6), 0, 1000, dt.datetime(2026, 2, 20, 9), 200, "text/csv",
         BODY_HEADER_ONLY),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_records_match_python_csv(spark):
    got = [(r.timestamp, r.source, r.message)
           for r in X.log_csv_scan(pages(spark)).where(F.col("request_id") == "r2").orderBy("record_no").collect()]
    assert got == brute_records(BODY_A)
    assert got[0][2] == 'a, b "c"'
    assert got[1][1] is None and got[1][2] == "line1\r\nline2"
    assert got[2][1] == " lg-n02 " and got[2][2] == "  spaced  "
    assert got[3][2] == "bad � byte"


def test_union_keeps_repeated_pages(spark):
    assert X.union_log_batches(pages(spark)).count() == 2 * len(brute_records(BODY_A))


def test_normalize_utc(spark):
    got = {r.record_no: (r.ts, r.valid) for r in X.normalize_utc(pages(spark)).where("request_id = 'r2'").collect()}
    assert got[1] == (dt.datetime(2026, 2, 20, 5, 0, 0, 500000), True)
    assert got[2] == (dt.datetime(2026, 2, 20, 4, 0), True)
    assert got[3] == (dt.datetime(2026, 2, 20, 3, 0), True)
    assert got[4] == (None, False)


def test_ingest_keeps_latest_page_and_quarantines_bad_time(spark):
    good, bad = X.ingest_export_pages(pages(spark))
    assert good.count() == 3
    assert [r.request_id for r in bad.collect()] == ["r3"]


def test_slice_completeness(spark):
    got = {r.slice_start: r for r in X.export_slice_completeness(pages(spark)).collect()}
    first = got[S0]
    assert (first.pages, first.records, first.failed_requests, first.refetched, first.complete) == (1, 4, 1, 1, True)
    second = got[S1]
    assert (second.pages, second.records, second.complete) == (1, 0, True)


def test_long_fields_and_lone_carriage_returns(spark):
    """Made-up page: a message of 1 MB, and a carriage return that does not end a record."""
    long = "x" * 1_000_000
    body = f"timestamp,source,message\r\nt1,n1,{long}\r\nt2,n2,one\rtwo\nt3,n3,\"a\rb\r\nc\"\r\n".encode()
    page = spark.createDataFrame([("r", S0, S1, 0, 1000, S1, 200, "text/csv", body)], PAGE_SCHEMA)
    got = [(r.source, r.message) for r in X.log_csv_scan(page).orderBy("record_no").collect()]
    assert got == [("n1", long), ("n2", "one\rtwo"), ("n3", "a\rb\r\nc")]
