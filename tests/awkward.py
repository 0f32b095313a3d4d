"""Synthetic input tables that consist mostly of edge cases.

Values are drawn from small domains, so ties, duplicates and gaps of exactly a minute, half an hour, an hour or a
day are common. Keys are skewed: one user, session, product and event ID each account for about a third of the
rows. All corrupt lines, malformed files and addresses are synthetic test data.
"""

import datetime as dt
import gzip
import json
import random
from urllib.parse import quote_plus

from tests.builders import at, event, event_id, event_json

DAY_OFFSETS = (
    -9,
    -8,
    -2,
    -1,
    0,
    0,
    0,
    1,
    5,
    6,
    7,
    17,
    18,
    25,
    29,
    30,
    31,
    32,
    34,
    35,
    35,
)
EDGE_CASE_TIMESTAMPS = (None, None, at(days=-20500))
TEXTS = (
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "\U0001f6d2",
    'say "a,\nb"',
    "\\N",
)
EVENT_TYPES = ("page_view", "add_to_cart", "remove_from_cart", "purchase", "search") * 4
URLS = (
    *(
        None,
        "",
        "?q=only",
        "#top",
        "/a",
        "/a",
        "/a?q=x",
        "/a#?q=y",
        "/b",
        "/b",
        "/c?p=1&q=z#w",
        "/c?q=&q=x",
        "/é",
    ),
    *(
        "/d?to=a@b_c@d.example&from=192.0.2.1.5.6.7.8",
        "/d?u=x%40192.0.2.9&v=1234.5.6.7890",
        "/e?" + "x" * 15_000,
    ),
)
EDGE_CASE_LINES = (
    *(
        "",
        " \t ",
        " ",
        "null",
        "17",
        '"text"',
        "{}",
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{},",
        "{}]",
        "{} x",
    ),
    *(
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ty"}',
        '{"city": "x\t,"b":1}',
        '{"a": "\\x"}',
    ),
    *(
        '{"a": 1',
        '{"a": 1}], "b": [2',
        '{"a": 1}, "b": 2',
        '{"a": 1, "a": "s", "A": null, "": [{"a": 1, "a": 2}]}',
    ),
    *(
        '{"a\\"b": "\\\\", "\\u0063": {"timestamp": 1}, "d": "true", "e": "{", "f": -1e5}',
        "no route to 192.0.2.4",
    ),
    *(
        "\ufeff{}",
        '{},{"_end_mark":""}]} junk',
        "{1: 2}",
        '{"user_id": "user_1',
        "user_10 xanon_17",
        "éuser_17-",
    ),
)
EDGE_CASE_VALUES = {
    "event_id": (
        None,
        "",
        17,
        "test-1",
        event_id(1) + " ",
        event_id(1) + "\n",
        event_id(171).upper(),
    ),
    "event_type": (None, "test", "test", "Purchase", "login", "logout", True),
    "timestamp": (
        *(
            None,
            "",
            "2026",
            1767225600,
            "2026-02-30T00:00:00Z",
            "2026-01-01T24:00:00Z",
            "2026-01-01T23:59:60Z",
        ),
        *(
            "2026-01-01 23:30:00-02:00",
            "2026-01-01T00:00:00+18:00",
            "2026-01-01T00:00:00+18:01",
        ),
        *(
            "2026-01-01T00:00:00.5",
            "2026-01-01T00:00:00.1234567Z",
            "2026-01-01T00:00:00Z\n",
            "1969-12-31T23:59:59.9Z",
        ),
    ),
    "product_price": (
        None,
        0,
        -1,
        "5.5",
        "5.",
        "1e3",
        " 5",
        "$5",
        1e21,
        True,
        [5],
        {"amount": 5},
    ),
    "quantity": (
        None,
        0,
        -1,
        2.7,
        -0.5,
        3.0,
        "4",
        "4.0",
        "two",
        2147483647,
        2147483648,
    ),
    "user_id": (None, "", "user_1", 17, 1.5, False, [1, "a"], {"id": 1}),
    "device_type": (None, "tv", "Mobile", "phone"),
    "search_query": (
        None,
        "",
        "  ",
        " Red  KETTLE ",
        "red kettle",
        "CRÈME\tbrûlée",
        42,
    ),
    "search_results_count": (None, 0, "0", 0.4, 7, "many", 1e12),
}
FOLDERS = (
    *(
        "year=2026/month=01/day=01/",
        "year=2026/month=1/day=2/",
        "year=2026/month=02/day=30/",
        "",
        "a b/é+1/",
    ),
    *(
        "year=2025/month=12/day=31/year=2026/day=x/",
        "day=05/month=01/year=2026/",
        "xyear=2026/month=1/day=1/",
    ),
    *("year=99999999999/month=1/day=1/", "../", "100%/"),
)
AREAS = ("results/", "Results/", "results", "transformed/", "raw/", "")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    files = generator.raw_files()
    return {
        "shop_events": generator.shop_events(),
        "raw_lines": generator.raw_lines(),
        "raw_files": files,
        "file_notices": generator.file_notices([file["object_key"] for file in files]),
        "transform_runs": generator.transform_runs(),
        "stored_objects": generator.stored_objects(),
        "catalog_partitions": [
            {"folder": folder, "registered_at": at()}
            for folder in (
                "year=2026/month=01/day=01",
                "year=2026/month=1/day=2",
                "year=2020/month=01/day=01",
                "junk",
            )
        ],
        "report_runs": generator.report_runs(),
        "job_runs": generator.job_runs(),
    }


class _DataGenerator(random.Random):
    def instant(self) -> dt.datetime:
        return at(
            days=self.choice(DAY_OFFSETS),
            minutes=self.choice((0, 0, 1, 20, 30, 60, 90, 120, 1410, 1439)),
            seconds=self.choice((0, 0, 0, 0, 59, self.uniform(0, 3600))),
            microseconds=self.choice((0, 0, 0, 1, -1)),
        )

    def skewed(self, prefix: str, cardinality: int) -> str | None:
        return self.choices(
            (
                f"{prefix}0",
                f"{prefix}{self.randrange(cardinality)}",
                self.choice(TEXTS),
            ),
            (4, 7, 1),
        )[0]

    def shop_events(self) -> list[dict]:
        rows = [
            {
                "event_id": self.choice(
                    (
                        event_id(0),
                        event_id(self.randrange(900)),
                        self.skewed("test-", 900),
                    )
                ),
                "event_type": self.choice(
                    (*EVENT_TYPES, "login", "Purchase", "search>purchase", "", None)
                ),
                "event_timestamp": (
                    self.instant()
                    if self.random() < 0.95
                    else self.choice(EDGE_CASE_TIMESTAMPS)
                ),
                "user_id": self.skewed("user_", 12),
                "session_id": self.skewed("session_", 60),
                "page_url": self.choice(URLS),
                "product_id": self.skewed("prod_", 5),
                "product_name": self.choice(TEXTS),
                "product_category": self.choice(TEXTS[:6]),
                "product_price": self.choice(
                    (None, 0.0, -0.0, -2.5, 0.25, 9.75, 9.75, 9.75, 19.5)
                ),
                "quantity": self.choice((None, 0, -1, 1, 1, 2, 3)),
                "device_type": self.choice((None, "", "mobile", "desktop", "Mobile")),
                "browser": self.choice(TEXTS),
                "country": self.choice(TEXTS[:5]),
                "city": self.choice(TEXTS),
                "arrived_at": self.instant(),
            }
            for _ in range(2500)
        ]
        crawler_events = [
            event(user_id="crawler", event_timestamp=at(minutes=59, seconds=3 * i))
            for i in range(45)
        ]
        probe_events = [
            event(event_id="test-1767268800", event_timestamp=timestamp)
            for timestamp in (None, at())
        ]
        short_session_events = [
            row | {"session_id": f"brief_{i // 2}", "user_id": f"anon_{i // 3}"}
            for i, row in enumerate(rows[:300])
        ]
        return [
            *rows,
            *self.sample(rows, 200),
            *crawler_events,
            *probe_events,
            *short_session_events,
        ]

    def line(self) -> str:
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_LINES)
        fields = {
            "event_type": self.choice(EVENT_TYPES),
            "timestamp": self.instant().isoformat(),
            "city": self.choice((*TEXTS, "a b")),
            "search_query": self.choice(EDGE_CASE_VALUES["search_query"]),
        }
        fields |= {
            name: self.choice(EDGE_CASE_VALUES[name])
            for name in self.sample(list(EDGE_CASE_VALUES), self.randrange(3))
        }
        event_number = self.choice((0, self.randrange(300), self.randrange(1500)))
        text = json.dumps(
            json.loads(event_json(event_number, **fields)),
            ensure_ascii=self.random() < 0.5,
        )
        duplicate_key_lines = (
            '{"quantity": "overruled", ' + text[1:],
            text[:-1] + ', "city": null}',
        )
        return self.choice((text, text, f" {text}\t", *duplicate_key_lines))

    def raw_lines(self) -> list[dict]:
        texts = [*EDGE_CASE_LINES, *(self.line() for _ in range(1500))]
        ids = self.sample(range(len(texts)), len(texts))
        return [
            {"line_id": id_, "arrived_at": self.instant(), "line_text": text}
            for id_, text in zip(ids, texts)
        ]

    def key(self, index: int) -> str:
        return f"{self.choice(FOLDERS)}file-{index}"

    def raw_files(self) -> list[dict]:
        def make_content() -> bytes:
            newline = self.choice(("\n", "\r\n"))
            return (
                newline.join(self.line() for _ in range(self.randrange(12)))
                + self.choice((newline, ""))
            ).encode()

        five_percent_corrupt = "\n".join([event_json()] * 19 + ["junk"]).encode()
        factories = (
            lambda: (".gz", gzip.compress(make_content())),
            lambda: (
                ".gz",
                gzip.compress(make_content()) + gzip.compress(make_content()),
            ),
            lambda: (".json", make_content()),
            lambda: (".json", five_percent_corrupt),
            lambda: (".gz", b""),
            lambda: (".gz", gzip.compress(make_content())[:-3]),
            lambda: (".gz", gzip.compress(make_content()) + b"tail"),
            lambda: (".gz", five_percent_corrupt),
            lambda: (".GZ", gzip.compress(make_content())),
            lambda: (
                ".gz",
                gzip.compress(five_percent_corrupt + "é".encode("latin-1")),
            ),
        )
        files = [factory() for factory in (*factories, *factories[:3] * 20)]
        return [
            {
                "object_key": self.key(i) + suffix,
                "delivered_at": self.choice((self.instant(), at(days=2))),
                "file_bytes": file_bytes,
            }
            for i, (suffix, file_bytes) in enumerate(files)
        ]

    def file_notices(self, keys: list[str]) -> list[dict]:
        encoded_keys = [
            *(quote_plus(key, safe="/") for key in keys),
            None,
            "missing.gz",
            "%zz",
            "%ff",
            "%",
        ]
        notices = [
            {
                "notice_id": i,
                "sent_at": self.instant(),
                "object_keys": self.choices(encoded_keys, k=self.randrange(5)),
            }
            for i in range(70)
        ]
        return [
            *notices,
            *notices[:5],
            {"notice_id": 70, "sent_at": at(), "object_keys": None},
        ]

    def transform_runs(self) -> list[dict]:
        return [
            {
                "run_id": i,
                "notice_id": self.choice((None, 0, 0, self.randrange(80))),
                "started_at": self.instant(),
                "duration_ms": self.choice(
                    (None, -5, 0, 1, 1000, 60_000, 1_200_000, 4_000_000)
                ),
                "run_status": self.choice(("ok", "ok", "OK", "error", "throttled")),
            }
            for i in range(300)
        ]

    def stored_objects(self) -> list[dict]:
        return [
            {
                "object_key": self.choice(AREAS) + self.key(i),
                "size_bytes": self.choice((0, 10, 5_000_000_000)),
                "modified_at": self.instant(),
            }
            for i in range(300)
        ]

    def logged_run(self) -> dict:
        return {
            "started_at": self.instant(),
            "duration_ms": self.choice(
                (None, 0, 7, 2**31 - 1, self.randrange(100_000))
            ),
            "run_status": self.choice(
                ("SUCCEEDED", "SUCCEEDED", "succeeded", "FAILED", "TIMEOUT", "RUNNING")
            ),
        }

    def report_runs(self) -> list[dict]:
        runs = [
            self.logged_run()
            | {
                name: self.choice((None, 0, 1, 2, 60))
                for name in ("partitions_read", "partitions_total")
            }
            | {"query_id": i, "report_name": self.skewed("saved_", 3)}
            | {"bytes_scanned": self.choice((None, 10**12))}
            for i in range(900)
        ]
        return [*runs, *runs[:90]]

    def job_runs(self) -> list[dict]:
        return [
            self.logged_run()
            | {
                "job_run_id": i,
                "job_name": self.skewed("crawl_", 60) or "",
                "workers": self.choice((None, 2, 99)),
            }
            for i in range(300)
        ]
