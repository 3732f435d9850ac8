import datetime as dt

from dwell.llm.url_filters import filter_captures, validity_intervals

day = lambda n: dt.datetime(2026, 1, n)

# Invented domains: relisting, removal at the moment of listing, repeats and unusable rows.
CHANGES = [
    ("bad.example", "spam", "add", day(5)), ("bad.example", "spam", "add", day(5)), ("bad.example", "spam", "add", day(7)),
    ("bad.example", "spam", "remove", day(10)), ("bad.example", "spam", "add", day(20)), ("Shop.bad.example", "malware", "add", day(8)),
    ("x.example", "spam", "add", day(3)), ("x.example", "spam", "remove", day(3)), (None, "spam", "add", day(1)), ("y.example", None, "add", None),
    ("z.example", None, "add", day(2)), ("z.example", "spam", "remove", day(1)),
]


def test_intervals_and_blocking_at_fetch_time(spark):
    changes = spark.createDataFrame(CHANGES, "domain string, category string, action string, changed_at timestamp_ntz")
    got = {(r.domain, r.category, r.valid_from, r.valid_to) for r in validity_intervals(changes).collect()}
    assert got == {
        ("bad.example", "spam", day(5), day(10)),
        ("bad.example", "spam", day(20), None),
        ("shop.bad.example", "malware", day(8), None),
        ("z.example", None, day(2), None),
    }
    pages = [
        (1, "http://bad.example/a", day(4), None),
        (2, "http://BAD.example:80/a?b", day(5), "bad.example"),
        (3, "https://u@www.bad.example./", day(9), "bad.example"),
        (4, "http://bad.example", day(10), None),
        (5, "http://shop.bad.example/", day(12), "shop.bad.example"),
        (5, "http://shop.bad.example/", day(7), "bad.example"),
        (6, "http://notbad.example/bad.example", day(25), None),
        (7, "http://x.example/", day(4), None),
        (8, "//z.example", day(4), "z.example"),
        (9, None, day(4), None),
        (None, "no address", None, None),
        (11, "http://bad.example", None, None),
    ]
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, domain string")
    rows = filter_captures(captures, changes).collect()
    order = lambda r: (r[0] or 0, str(r[1]))
    assert sorted(((r.page_id, r.fetched_at, r.domain) for r in rows), key=order) == sorted(((p, t, d) for p, _, t, d in pages), key=order)
    assert all(r.blocked == (r.domain is not None) for r in rows)
    assert not any(r.blocked for r in filter_captures(captures, changes.limit(0)).collect())
    assert filter_captures(captures.limit(0), changes).count() == 0
