"""Loan feed classification, flattening and merge; JSON files; the HTTP source over file:// URLs."""

from __future__ import annotations

import datetime
import json
import os

from cardwise.operators.loan_feed import classify_responses, flatten_feed, upsert_applications
from cardwise.sources.files import json_scan, read_raw_json
from cardwise.sources.http_feed import http_json_scan
from tests.rows import raw

# Made-up loan applications for the tests.
A1 = {"Application_ID": "LN0000000001", "Application_Status": "Y", "Credit_History": "1", "Married": "Yes"}
A2 = {"Application_ID": "LN0000000002", "Application_Status": "N", "Credit_History": 0, "Notes": "late docs"}


def _resp(fid, body, status=200, day=1):
    return dict(fetch_id=fid, url=f"https://loans.example.net/{fid}", status_code=status,
                fetched_at=datetime.datetime(2020, 3, day), body=body)


def test_classify_and_flatten(spark):
    rows = [
        _resp(1, json.dumps([A1, A2])),
        _resp(2, json.dumps([A1])[:-5]),                 # cut off
        _resp(3, json.dumps({"error": "x"}), status=500),
        _resp(4, "[]"),
        _resp(5, json.dumps([A1, 7])),                    # an element that is not an object
        _resp(6, None),
        _resp(7, json.dumps({"error": "x"})),             # 200 but not an array
    ]
    feed = raw(spark, "loan_feed", rows)
    got = {r.fetch_id: (r.outcome, r.object_count) for r in classify_responses(feed).collect()}
    assert got == {1: ("loaded", 2), 2: ("malformed", 0), 3: ("http_error", 0), 4: ("loaded", 0),
                   5: ("malformed", 0), 6: ("malformed", 0), 7: ("malformed", 0)}
    flat = {r.application_id: r for r in flatten_feed(feed).collect()}
    assert set(flat) == {"LN0000000001", "LN0000000002"}
    assert flat["LN0000000001"].credit_history == 1 and flat["LN0000000002"].credit_history == 0
    assert flat["LN0000000002"].notes == "late docs"
    assert flat["LN0000000001"].married == "Yes" and flat["LN0000000002"].married is None


def test_upsert_latest_fetch_wins_and_is_idempotent(spark):
    loans = raw(spark, "loan_applications", [
        {"Application_ID": "LN0000000001", "Application_Status": "N"},
        {"Application_ID": "LN0000000001", "Application_Status": "N"},
        {"Application_ID": "LN0000000009", "Application_Status": "Y"},
        {"Application_ID": "LN0000000009", "Application_Status": "Y"},
    ])
    newer = dict(A1, Application_Status="N", Income="high")
    feed = raw(spark, "loan_feed", [
        _resp(2, json.dumps([newer, A1]), day=5),        # same fetch: the later position wins
        _resp(1, json.dumps([newer]), day=9),            # later fetch wins over a greater fetch_id
        _resp(3, json.dumps([A2]), day=1),
    ])
    merged = upsert_applications(loans, feed)
    rows = sorted(merged.collect(), key=lambda r: (r.Application_ID, r.Application_Status))
    ids = [r.Application_ID for r in rows]
    assert ids == ["LN0000000001", "LN0000000002", "LN0000000009", "LN0000000009"]
    assert rows[0].Income == "high" and rows[0].Application_Status == "N"
    again = upsert_applications(merged, feed)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_json_lines_need_single_line_mode(spark, scratch):
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as f:
        f.write(json.dumps({"BRANCH_CODE": 1, "BRANCH_NAME": "A"}) + "\n" + json.dumps({"BRANCH_CODE": 2}) + "\n")
    assert json_scan(spark, path, multiline=True).count() == 1
    both = read_raw_json(spark, path, "branch_records", multiline=False)
    assert sorted(r.BRANCH_CODE for r in both.collect()) == [1, 2]
    assert both.columns[0] == "BRANCH_CODE" and "LAST_UPDATED" in both.columns


def test_http_source_over_file_urls(spark, scratch):
    good = os.path.join(scratch, "page1.json")
    with open(good, "w") as f:
        json.dump([A1, A2], f)
    urls = [f"file://{good}", f"file://{os.path.join(scratch, 'missing.json')}"]
    fetched = http_json_scan(spark, urls)
    got = {r.url: r for r in fetched.collect()}
    assert got[urls[0]].status_code == 200 and got[urls[1]].status_code == 0
    outcomes = {r.fetch_id: r.outcome for r in classify_responses(fetched).collect()}
    assert sorted(outcomes.values()) == ["http_error", "loaded"]
    assert flatten_feed(fetched, pass_through=False).count() == 2


def test_fetch_keeps_http_error_status_and_body(monkeypatch):
    import io
    import urllib.error

    from cardwise.sources import http_feed

    def refuse(url, timeout):
        # A made-up rate-limit answer, raised the way urllib reports HTTP errors.
        raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"error": "rate limited"}'))

    monkeypatch.setattr(http_feed.urllib.request, "urlopen", refuse)
    assert http_feed.fetch("https://loans.example.net/1", 5) == (429, '{"error": "rate limited"}')

    def unreachable(url, timeout):
        raise urllib.error.URLError("no route")

    monkeypatch.setattr(http_feed.urllib.request, "urlopen", unreachable)
    assert http_feed.fetch("https://loans.example.net/2", 5) == (0, None)
