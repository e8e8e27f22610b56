import time

import pytest

from portledger.plans.links import health
from tests.support import read_table_rows, collect_rows, table

# Reference resolution examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def read_latest_fetches(data_dir: str) -> dict[str, dict]:
    return {
        row["url"]: row
        for row in sorted(
            read_table_rows(data_dir, "web_fetches"), key=lambda row: row["fetch_id"]
        )
    }


def test_follows_at_most_ten_redirects(spark):
    html = "".join(
        f'<a href="/{path}#part" target="">{path}</a>'
        for path in (0, 1, 11, "lost", "failed", "never")
    )
    fetches = [
        {"url": "http://h/", "html": '<a href="/stale" target="_blank">'},
        {"url": "http://h/", "html": html},
        *[
            {"url": f"http://h/{hop}", "status": 301, "redir": f"http://h/{hop + 1}"}
            for hop in range(11)
        ],
        {"url": "http://h/11", "status": 200},
        {"url": "http://h/lost", "status": 302, "redir": "http://h/never"},
        {"url": "http://h/failed", "error": "timeout"},
    ]
    audit_df = health.audit_links(
        table(
            spark,
            "web_fetches",
            [{"fetch_id": n} | fetch for n, fetch in enumerate(fetches)],
        )
    )
    assert sorted(collect_rows(audit_df, "name", "status", "redir", "error")) == [
        ("0", 666, None, None),
        ("1", 200, "http://h/11", None),
        ("11", 200, None, None),
        ("failed", 666, None, "timeout"),
        ("lost", None, None, None),
        ("never", None, None, None),
    ]
