"""The search source's slicing and HTTP request shape, without a server."""

import datetime as dt

from eventrecon.sources import log_search as LS


def test_slices_cover_the_window_once():
    start = dt.datetime(2026, 2, 13, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(hours=72)
    slices = LS._slices(start, end, dt.timedelta(hours=6))
    assert len(slices) == 12
    assert slices[0][0] == start and slices[-1][1] == end
    assert all(a[1] == b[0] for a, b in zip(slices, slices[1:]))
    assert [inc for _, _, inc in slices] == [False] * 11 + [True]


def test_refinement_splits_until_pages_fit():
    # A made-up server holding 25 matches spread over one hour.
    start = dt.datetime(2026, 2, 13, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=2 * i) for i in range(25)]

    def transport(request):
        lo, hi = dt.datetime.fromisoformat(request["from"]), dt.datetime.fromisoformat(request["to"])
        hits = sorted((t for t in times if lo <= t and (t <= hi if request["to_inclusive"] else t < hi)),
                      reverse=True)
        page = hits[request["offset"]:request["offset"] + request["size"]]
        body = "timestamp,source,message\r\n" + "".join(f"{t.isoformat()},n1,m\r\n" for t in page)
        return 200, body.encode()

    from eventrecon.sources.export_pages import body_records

    rows = LS.read_slice(transport, body_records, ["s"], "p", start, start + dt.timedelta(hours=1), True,
                         size=4, cap=8, min_span=dt.timedelta(seconds=1))
    assert sorted(dt.datetime.fromisoformat(r[4]) for r in rows) == times
    assert len({(r[0], r[1]) for r in rows}) > 1


def test_http_request_carries_no_token():
    t = LS.HttpSearchTransport("https://logs.example.invalid/api/search", token_env="MADE_UP_TOKEN_VAR")
    body = t.body({"streams": ["s1"], "phrase": "p", "from": "a", "to": "b", "to_inclusive": False,
                   "offset": 1000, "size": 1000})
    assert body["offset"] == 1000 and body["limit"] == 1000
    assert body["timerange"]["to_bound"] == ")"
    assert "MADE_UP_TOKEN_VAR" not in repr(body)
