from __future__ import annotations

from datetime import datetime

from ledgerline.llm.revisits import resolve_revisits


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2024, 1, d, h)
    rows = [  # made up for the test
        (1, "HTTP://Site.org:80/a#top", day(1), "response", {"ETag": '"x"', "Content-Type": "text/html", "Age": "5"}),
        (2, "http://site.org/a", day(2), "response", {"etag": '"y"', "Content-Type": "text/html", "Age": "5"}),
        (3, "http://site.org/a", day(1, 5), "revisit", {"ETag": 'W/"x"', "Content-Type": "none", "AGE": "9"}),
        (4, "http://site.org/a", day(9), "revisit", {"ETag": '"x"'}),
        (5, "http://site.org/a", day(1), "revisit", {"ETag": '"x"'}),
        (6, "http://site.org/b", day(3), "revisit", None),
        (7, None, day(3), "revisit", {}),
        (8, "http://site.org/a", day(9, 1), "revisit", None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched timestamp, kind string, headers map<string,string>")
    found = {r.record_id: (r.response_id, r.outcome, r.headers) for r in resolve_revisits(records).collect()}
    assert found == {
        3: (1, "resolved", {"etag": 'W/"x"', "content-type": "text/html", "age": "9"}),
        4: (2, "changed", None),
        5: (None, "no response", None),
        6: (None, "no response", None),
        7: (None, "no response", None),
        8: (2, "resolved", {"etag": '"y"', "content-type": "text/html", "age": "5"}),
    }
    assert resolve_revisits(records.limit(0)).count() == 0


def test_records_with_missing_and_repeated_ids(spark):
    at = lambda d: datetime(2024, 1, d)
    rows = [  # made up for the test
        (1, "http://site.org/a", at(1), "response", {"age": "1"}),
        (None, "http://site.org/b", at(1), "response", {"age": "2"}),
        (None, "http://site.org/a", at(2), "revisit", None),
        (None, "http://site.org/c", at(2), "revisit", None),
        (5, "http://site.org/a", at(3), "revisit", None),
        (5, "http://site.org/a", at(3), "revisit", None),
        (6, "http://site.org/b", at(3), "revisit", None),
        (1, "http://site.org/a", at(1), "response", {"age": "1"}),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched timestamp, kind string, headers map<string,string>")
    found = [(r.record_id, r.response_id, r.outcome, r.headers) for r in resolve_revisits(records).collect()]
    a, b = {"age": "1"}, {"age": "2"}
    expected = [(None, 1, "resolved", a), (None, None, "no response", None), (5, 1, "resolved", a), (5, 1, "resolved", a), (6, None, "resolved", b)]
    assert sorted(found, key=str) == sorted(expected, key=str)
