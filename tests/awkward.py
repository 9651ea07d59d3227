"""Generate small random input tables with a high rate of edge cases.

All data is synthetic, including the malformed JSON and markup. Values are sampled from small pools and timestamps
from a coarse grid, so ties, duplicates and exact boundaries (30 minutes, 7 days, 30 days) are frequent. Keys are
skewed: one visitor, one session and one page load each account for about a third of their tables' rows.
"""

import json
import math
import random
from datetime import UTC, timedelta

from clickloom.events import SESSION_EVENTS, VITALS
from tests.rows import entry, event, march_utc, to_epoch_micros

EVENT_NAMES = [
    *SESSION_EVENTS,
    *VITALS,
    *["page_view"] * 6,
    *["exception"] * 3,
    "purchase",
    "PAGE_VIEW",
    "LCP ",
    "scroll",
]
URLS = [
    *(
        f"https://shop.example/{path}"
        for path in (
            "",
            "a",
            "a?x=1",
            "ab",
            "abc",
            "ba",
            "A",
            "a#top",
            "é",
            "🧦",
            "\uffee",
        )
    ),
    *(
        "HTTPS://SHOP.example:8/b",
        "https://other.example",
        "/cart",
        "?only=query",
        "",
        None,
    ),
]
NUMBERS = [
    0,
    250,
    2500,
    4000,
    -50.0,
    0.0,
    0.1,
    99.9,
    200.0,
    2500.5,
    -1e-300,
    1e30,
    math.nan,
    math.inf,
    "12",
    None,
]
DOUBLES = [
    0.0,
    0.0125,
    0.49999999999999994,
    -2.5,
    12.5,
    100.0,
    900.0,
    2500.0,
    1e19,
    math.nan,
    -math.inf,
    None,
]
RATINGS = ["good", "ni", "needs-improvement", "poor", "Poor", "", None]
MESSAGES = ["x is 12", "x  is\t345 ", "boom", 'say "é"\n\tat f (a.js:1)', "", None]

VALID_JSON = [
    *(
        '{"a": 1}',
        '{"a": 1, "a": [2]}',
        "[]",
        "null",
        "-0",
        "1e999",
        '"<!-- \\u00e9 \\/ -->"',
        '{"": {"b": "</p>"}}',
    ),
    "123456789012345678901234567890123456789012345",
]
BROKEN_JSON = [
    *(
        '{"a": 1,}',
        "[1,]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ny"}',
        '{"a": "\\x"}',
        "/* c */ 1",
        "+1",
        ".5",
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1};',
        "1, 2",
        "1] [2",
        '{"a": 1',
        '{"a": "x',
        "{a: 1}",
        "tru",
        "Infinity",
    ),
]
SCRIPT_TAGS = [
    *['<script type="application/ld+json">{}</script>'] * 4,
    "<SCRIPT id='a>b' TYPE = 'Application/LD+JSON' defer>{}</SCRIPT >",
    "<script\ntype=application/ld+json>\ufeff\xa0{}\u2028\n</script>",
    '<!-- <script type="application/ld+json">{}</script> -->',
    '<script data-type="application/ld+json">{}</script>',
    '<script type="application/ld+json; v=2">{}</script>',
    '<script type="module" type="application/ld+json">{}</script>',
    "<script title='type=\"application/ld+json\"'>{}</script>",
    "<script>var tag = '<script type=\"application/ld+json\">'; {}</script>",
    "<a title='<script type=application/ld+json>'>{}</a>",
    '<scripts type="application/ld+json">{}</scripts>',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    return {
        "export_events": generator.with_repeats(
            [generator.export_event() for _ in range(2500)], generator.redelivered
        ),
        "export_lines": [generator.export_line(i) for i in range(300)],
        "page_loads": [generator.page_load(i) for i in range(30)],
        "vitals_reports": generator.with_repeats(
            [generator.vitals_report(i) for i in range(900)]
        ),
        "browser_errors": generator.with_repeats(
            [generator.browser_error(i) for i in range(500)]
        ),
        "browser_calls": generator.with_repeats(
            [generator.browser_call(i) for i in range(600)]
        ),
        "page_snapshots": [generator.page_snapshot(i) for i in range(400)],
        "log_messages": generator.with_repeats(
            [generator.log_message(i) for i in range(200)]
        ),
    }


class _RecordGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def record(self, **pools) -> dict | None:
        return (
            None
            if self.random() < 0.2
            else {field: self.choice(pool) for field, pool in pools.items()}
        )

    def with_repeats(self, rows: list[dict], make_duplicate=dict) -> list[dict]:
        rows += [make_duplicate(row) for row in self.choices(rows, k=len(rows) // 5)]
        self.shuffle(rows)
        return rows

    def moment(self, days=(10,)):
        return march_utc(
            self.choice(days),
            self.pick(7, 13, 23),
            self.pick(0, 30, 59, 60, 120),
            self.pick(0, 0, 0, 1e-6),
        )

    def export_event(self) -> dict:
        session_id = self.pick(*[1] * 6, *range(2, 14), None)
        days = (-4, 1, 2, 9, 10, 17, 24, 25, 26, 27, 30, 31, 32)
        row = event(
            self.choice(EVENT_NAMES),
            self.moment(
                days if session_id in (1, None) else days[session_id - 2 : session_id]
            ),
            visitor=self.pick(*["kiosk"] * 7, *"abcdefghij", "é", "", None),
            session=session_id,
            usd=self.pick(None, None, 0.0, 19.99, 250.1, -5.0),
            page_location=self.choice(URLS),
            page_referrer=self.choice(URLS),
            page_type=self.pick("product", "product", "cart", 404, "404", "", None),
            session_engaged=self.pick(
                *[None, "0", 0, "yes", "", "NaN", "1d", -1.0] * 6, "1", " 0.5 ", 1, 1.0
            ),
            medium=self.pick("cpc", "CPC", "(none)", "won", "", *[None] * 12),
            source=self.pick("search", "mail", None, None),
            campaign=self.pick("spring", "", 7, None),
            currency=self.pick("AUD", "USD", None),
            transaction_id=self.pick("t1", "t2", "t3", "", None),
            metric_id=self.pick(*"abcdefghijklmnop", "", None),
            metric_value=self.choice(NUMBERS),
            metric_rating=self.choice(RATINGS),
            debug_target=self.pick("div", "img", "", "(not set)", None),
            debug_target2=self.pick(">p", None, None),
            call_timestamp=self.pick(1709251200000, 2**63 - 1, -(2**63), -1, None),
            page_timestamp=self.pick(
                1000.5,
                -1000.5,
                0.49999999999999994,
                1709251200000,
                1e300,
                math.nan,
                None,
            ),
            effective_connection_type=self.pick("4g", "unknown", "", None),
            save_data=self.pick("true", None),
            width=self.pick(0, -1, 767, 768, 1199, 1200, *[None] * 6),
            error_type=self.pick("javascript", "network", None),
            error_message=self.pick(*MESSAGES, 404, "404"),
            error_filename=self.pick("a.js", "a.js?v=2", "", None),
            error_lineno=self.pick("3", 3, None),
            user_id=self.pick(*[None] * 5, "", *["ann"] * 2, "a"),
            user_properties=self.pick(
                None,
                [],
                *[
                    [entry("customer_group_name", name)]
                    for name in ("gold", "", 1, None)
                ],
            ),
            device=self.record(
                category=["mobile", "desktop", "", None],
                operating_system=["A", None],
                operating_system_version=["1", None],
                browser=["app", None],
                web_info=[
                    None,
                    {"browser": "B", "browser_version": "1"},
                    {"browser": "C"},
                ],
            ),
            geo=self.record(country=["X", "Y", None], region=["r", None]),
            traffic_source=self.record(
                medium=["organic", "cpc", None], name=["n", None]
            ),
            user_ltv=self.record(
                revenue=[1.5, 20.0, None], currency=["AUD", "USD", None]
            ),
        )
        if row["user_pseudo_id"] not in ("kiosk", "a", None) and row["user_id"]:
            row["user_id"] = f"account {'bcdefghijé'.find(row['user_pseudo_id']) // 3}"
        extra_params = [
            entry("ga_session_id", "1"),
            entry("page_type", None),
            {"key": "medium", "value": {}},
            entry(None, 1),
            None,
        ]
        params = row["event_params"] + self.choices(
            extra_params, k=self.pick(0, 0, 0, 1, 3)
        )
        self.shuffle(params)
        return self.redelivered(
            row | {"event_params": self.pick(*[params] * 30, [], None)}
        )

    def redelivered(self, row: dict) -> dict:
        is_intraday = row["event_date"] > "20240331" or self.random() < 0.1
        return row | {
            "table_suffix": "intraday_" * is_intraday + row["event_date"],
            "loaded_at": row["loaded_at"]
            + timedelta(hours=self.pick(0, 0, 0, 0, 2, 26, 200)),
        }

    def export_line(self, line_id: int) -> dict:
        def maybe_corrupt(valid_value, *invalid_values):
            return valid_value if self.random() < 0.85 else self.choice(invalid_values)

        session_param = {
            "key": "ga_session_id",
            "value": {
                "int_value": self.pick(7, "7", "-7", 7.5, "x", True, 2**63, None)
            },
        }
        fields = {
            "event_name": maybe_corrupt("page_view", "", 5, None),
            "event_date": maybe_corrupt(
                "20240229",
                "20230229",
                "2024-03-05",
                "2024035",
                20240305,
                "00000101",
                "20240305\n",
            ),
            "event_timestamp": maybe_corrupt(
                self.pick(0, "17", to_epoch_micros(march_utc(1))),
                -1,
                "soon",
                1.5,
                17.0,
                True,
                2**63 - 1,
                " 17",
            ),
            "user_pseudo_id": self.pick("v", "é\t", None),
            "event_params": maybe_corrupt(
                self.pick(
                    [session_param, entry("ga_session_id", 8)],
                    [3, None, session_param],
                    [],
                    None,
                ),
                "[]",
                {},
            ),
            "device": maybe_corrupt(
                self.pick(
                    {"web_info": {"browser": "B"}, "other": 1},
                    {"web_info": 3},
                    {},
                    None,
                ),
                "{}",
                [],
            ),
            "platform": "WEB",
        }
        text = json.dumps(
            {
                key: value
                for key, value in fields.items()
                if value is not None or self.random() < 0.5
            }
        )
        return {
            "line_id": line_id,
            "file_name": self.pick(
                "events_20240301-0.json",
                "events_20240301-1.json",
                "events_intraday_2-0-1",
                "events_-1",
                "x",
            ),
            "line_text": maybe_corrupt(
                self.pick(text, f" {text}\r", '{"event_name": 1, ' + text[1:]),
                "",
                f"[{text}]",
                text[:-1],
                f"{text} x",
            ),
        }

    def load_id(self) -> int | None:
        return self.pick(*[0] * 16, *range(1, 32), None)

    def page_load(self, load_id: int) -> dict:
        connection_pools = {
            "effective_type": ["4g", "", None],
            "save_data": [True, False, None],
        }
        return {
            "load_id": load_id,
            "started_at": self.moment(),
            "user_pseudo_id": self.pick("a", "b", None),
            "ga_session_id": self.pick(1, None),
            "page_location": self.choice(URLS),
            "page_type": self.pick("home", "", None),
            "device_category": self.pick("mobile", None),
            **{
                f"{vendor}_connection": self.pick(None, self.record(**connection_pools))
                for vendor in ("nav", "moz", "webkit")
            },
            **{
                f"{prefix}_{dimension}": self.pick(0, None, load_id)
                for prefix in ("inner", "client", "body")
                for dimension in ("width", "height")
            },
        }

    def vitals_report(self, report_id: int) -> dict:
        text_pool = ["div", "", None]
        time_pool = [0.0, 7.5, math.nan, None]
        return {
            "report_id": report_id,
            "load_id": self.load_id(),
            "reported_at": self.moment((9, 10, 12)),
            "metric_name": self.pick("TTFB", "FCP", "LCP", "CLS", "cls"),
            "metric_id": self.pick(*map(str, range(40)), None),
            "metric_value": self.choice(DOUBLES),
            "metric_delta": self.pick(0.0, 12.5, -2.5, 100.0, math.nan, None),
            "rating": self.choice(RATINGS),
            "attribution": self.record(
                **dict.fromkeys(
                    ("largest_shift_target", "event_type", "load_state"), text_pool
                ),
                element=["img", "", None],
                event_target=["button", "", None],
                largest_shift_time=time_pool,
                lcp_entry=[None, {"start_time": 0.0}, {"start_time": 3.0}],
                event_time=time_pool,
            ),
        }

    def browser_error(self, error_id: int) -> dict:
        field_pools = {
            "lineno": [0, 3, None],
            "colno": [0, 9, None],
            "error": ["E", "", None],
            "message": MESSAGES,
        }
        return {
            "error_id": error_id,
            "load_id": self.load_id(),
            "occurred_at": self.moment(),
            "node_name": self.pick("IMG", "Event", "", *[None] * 6),
            "src": self.pick("a.png", "", None),
            "href": self.pick("b.css", "", None),
            "message_text": self.pick("boom", " ", "", *[None] * 6),
            "error_event": self.record(filename=["a.js", "", None], **field_pools),
            "original_event": self.pick(
                None, self.record(filename=["b.js", "", None], **field_pools)
            ),
        }

    def browser_call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "load_id": self.load_id(),
            "occurred_at": self.moment(),
            "transport": self.pick(
                "xhr", "xhr", "fetch", "fetch", "console", "beacon", "XHR"
            ),
            "request_url": self.pick(
                "/a/12/34?x=/5",
                "/a/7/8#/9",
                "12/b3/",
                "https://9/٣",
                "/a/1\n",
                "?x",
                "",
                None,
            ),
            "response_url": self.pick("/a", "", None),
            "ready_state": self.pick(4, 4, 3, None),
            "status": self.pick(0, *[200] * 9, 399, 400, 499, 500, None),
            "rejected": self.pick(True, *[False] * 12, None),
            "message": self.choice(MESSAGES),
            "body_size": self.pick(0, 16384, 16385, 2**31 - 1, None),
        }

    def page_snapshot(self, snapshot_id: int) -> dict:
        blocks = [
            self.choice(SCRIPT_TAGS).replace(
                "{}", self.choice(self.pick(VALID_JSON, BROKEN_JSON, ["", " \n"]))
            )
            for _ in range(self.pick(0, 1, 2, 4))
        ]
        return {
            "snapshot_id": snapshot_id,
            "captured_at": self.moment((9, 10)),
            "url": self.pick("/a", "/a?x", "/b", "/c", "?x"),
            "html": self.pick(
                *[f"<html><head>{''.join(blocks)}</head><p>1 < 2</p></html>"] * 8,
                "",
                None,
            ),
        }

    def log_message(self, message_id: int) -> dict:
        shard = self.pick(
            "20240301",
            "20240310",
            "20240326",
            "20230101",
            "intraday_20240310",
            "202403011",
            "20240301\n",
        )
        resource_name = json.dumps(
            self.pick(
                *[f"datasets/d/tables/events_{shard}"] * 6, "é & ?", "", 5, None, {}
            )
        )
        payload = f'{{"resourceName": {resource_name}}}'
        body = self.pick(
            *[f'{{"protoPayload": {payload}}}'] * 6,
            f'\n {{"protoPayload": {payload}}}\t'.replace("/", "\\/").replace(
                "resourceN", "resource\\u004e"
            ),
            f'{{"protoPayload": {{"resourceName": "draft", "resourceName": {resource_name}}}}}',
            f'{{"protoPayload": {payload}, "protoPayload": 1}}',
            f'{{"protoPayload": {json.dumps(payload)}}}',
            f'{{"protoPayload": [{payload}]}}',
            f'{{"ProtoPayload": {payload}}}',
            f'[{{"protoPayload": {payload}}}]',
            self.choice(VALID_JSON),
            self.choice(BROKEN_JSON),
            "",
            None,
        )
        return {
            "message_id": message_id,
            "published_at": self.moment((9, 10)).replace(tzinfo=UTC),
            "body": body,
        }
