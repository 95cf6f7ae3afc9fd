"""Sample input rows. All IDs, locations, products and malformed documents are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

MONDAY = datetime(2024, 2, 5, tzinfo=timezone.utc)

COUNTRIES = [
    {"country": "Arland", "continent": "Europe"},
    {"country": "Borvia", "continent": "Europe"},
    {"country": "Cézar", "continent": "Asia"},
    {"country": "Dorn", "continent": "Africa"},
    {"country": "Emptia", "continent": "Oceania"},
]

NUMBERS_AS_TEXT = [
    "0",
    "7",
    "1500",
    "12.99",
    "-3.7",
    "-0.5",
    "007",
    "9" * 15,
    "3000000000",
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "12,99",
    "1e3",
    " 5",
    "5\n",
    "5.",
    ".5",
    "+5",
    "1" * 16,
    "٣",
]
DATES = [
    "20240205",
    "20240206",
    "20240211",
    "20240212",
    "20240229",
    "20240331",
    "19700101",
]
INVALID_DATES = [
    None,
    "",
    "2024-02-05",
    "20230229",
    "20241301",
    "2024020",
    "20240205\n",
    "00000101",
]
CITIES = [None, "", " ", "(not set)", "not available in demo dataset", "Lyon"]
EPSILONS = ["5", "5", "0.001", "40", "101", "0", "-1"]
DELTAS = ["1e-6", "1e-6", "0", "1e-5", "1", "-1e-6"]
SKUS = ["A", "B", "C", "D", "a", "", "é", "\uffee", "😀", None]

# Strings that do not parse as exactly one JSON object.
MALFORMED_JSON = [
    '{"date":',
    '{"date":"a"} {"date":"b"}',
    '{"date":"a"},{"date":"b"}',
    '{"date":"a"} ok',
    '{"date":"a"}]',
    '{"date":"a"},"end"]',
    "{}]}",
    '{}],"more":[{}',
    '{"ignored":[NaN]}',
    '{"ignored":{"deep":"\\x"}}',
    '{"visitNumber":NaN}',
    '{"visitNumber":-Infinity}',
    '{"visitNumber":01}',
    '{"visitNumber":1.}',
    '{"visitNumber":1.5.3}',
    '{"visitNumber":truex}',
    '{"date":"a",}',
    "{'date':'a'}",
    '{"date":"a\tb"}',
    "{1:2}",
    "\ufeff\ufeff{}",
    " \ufeff{}",
    "\xa0{}",
    "plain text",
    "[{}]",
    "null",
    "12",
    '"text"',
    "true",
]

# Valid JSON objects that cover parsing edge cases.
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    " \t{ }\r",
    '\ufeff{"date":"20240101"}',
    '{"date":"a","date":"b"}',
    '{"date":"a","date":null}',
    '{"Date":"a","GEONETWORK":{"continent":null}}',
    '{"d\\u0061te":"escaped key"}',
    '{"date":20240101,"visitId":17,"fullVisitorId":12345678901234567890123}',
    '{"date":1.50,"visitId":1e3,"visitStartTime":-0,"fullVisitorId":true}',
    '{"date" : 12990000.5 , "geoNetwork" : {"continent" : false, "city" : 0.10}}',
    '{"date":{"y":2024}}',
    '{"date":["20240101"],"visitId":[],"fullVisitorId":{}}',
    '{"date":"{not an object","visitId":"[1]","fullVisitorId":":1.5 \\":2 \\\\"}',
    '{"date":"","geoNetwork":{"continent":"(not set)","city":" "}}',
    '{"geoNetwork":{"continent":null}}',
    '{"geoNetwork":{"continent":{"name":"Asia"},"city":["Lyon"]}}',
    '{"geoNetwork":{"continent":"Asia","country":null,"city":"(Not Set)"}}',
    '{"geoNetwork":{"continent":null},"geoNetwork":{"country":"Dorn"}}',
    '{"geoNetwork":{"continent":"Asia","city":"Lyon"},"geoNetwork":"Asia"}',
    '{"geoNetwork":null,"device":null,"summary":null,"hits":null}',
    '{"geoNetwork":[{"continent":null}],"device":["mobile"],"summary":[1],"hits":{}}',
    '{"device":"mobile","summary":"none","hits":"none"}',
    '{"device":2.50}',
    '{"device":true}',
    '{"device":{"browser":"Fox","operatingSystem":7,"deviceCategory":null}}',
    '{"device":{"browser":null,"deviceCategory":{"kind":"tablet"}}}',
    '{"visitNumber":null,"summary":{"num_pageviews":2,"total_time_on_page":null}}',
    '{"visitNumber":"3","summary":{"num_pageviews":"2.9","num_events":-2.9}}',
    '{"visitNumber":true,"summary":{"num_pageviews":"two","num_events":[1]}}',
    '{"visitNumber":1e2,"summary":{"num_pageviews":"1e2","total_time_on_page":12990000.5}}',
    '{"visitNumber":{},"summary":{"num_events":1234567890123456,"num_pageviews":""}}',
    '{"a.b":1,"a":{"b":2,"c":{"deep":true}},"":null,"with space":{"":[]}}',
    '{"a":1,"b":2}',
    '{"a: BIGINT, b":2}',
    '{"a`: BIGINT, `b":2}',
    '{"date":1e400,"damaged":"no","visitId":"\\u0001{"}',
    '{"hits":[null,1,"x",[],{"type":"PAGE","time":2.9,"product":5},{"time":"7"}]}',
    '{"hits":[{"type":["PAGE"],"time":{},"product":[null,3,{"productAction":"purchase"}]}]}',
    '{"hits":[{"time":1e3,"product":[{"productAction":"purchase","productPrice":12990000.50}]}]}',
    '{"hits":[{"product":[{"productAction":"purchase","productSKU":{"id":1}}]}]}',
    '{"hits":[{"type":"PAGE"}],"hits":7}',
]


def event(message_id, seconds=0, **fields):
    """Build a valid session event enqueued ``seconds`` after ``MONDAY``."""
    summary = {"num_hits": 3, "num_pageviews": 2, "num_events": 1}
    return {
        "message_id": message_id,
        "enqueued_at": MONDAY + timedelta(seconds=seconds),
        "visitor_id": f"visitor {message_id}",
        "visit_id": "1",
        "visit_number": 1,
        "visit_start_time": str(int(MONDAY.timestamp())),
        "visit_date": "20240205",
        "geo": {"country": fields.pop("country", "Arland")}
        | {"continent": fields.pop("continent", "Europe"), "city": "Lyon"},
        "device": {"device_category": fields.pop("device_category", "desktop")},
        "summary": summary | {"total_time_on_page": fields.pop("time", 1000)},
        "purchases": [],
        **fields,
    }


def send(message_id, seconds, latency_ms=10.0, ok=True, producer="feed"):
    sent_at = MONDAY + timedelta(seconds=seconds)
    return dict(
        message_id=message_id,
        producer=producer,
        sent_at=sent_at,
        latency_ms=latency_ms,
        ok=ok,
    )


def bronze_file(name, text, seconds=0):
    path = name if "/" in name else f"events/{name}"
    return dict(
        file_path=path, modified_at=MONDAY + timedelta(seconds=seconds), file_text=text
    )


def bronze_write(write_id, name, text, arrival_seconds=0, modified_seconds=None):
    """Build a write that arrives ``arrival_seconds`` after ``MONDAY``, independent of its mtime."""
    file = bronze_file(
        name, text, -write_id if modified_seconds is None else modified_seconds
    )
    return file | {
        "write_id": write_id,
        "arrived_at": MONDAY + timedelta(seconds=arrival_seconds),
    }


def export(**files):
    """Build ``export_lines`` rows from a mapping of file names to their lines."""
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [
        dict(line_id=10 * index, file_name=name, line_text=text)
        for index, (name, text) in enumerate(lines)
    ]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def some(self, factory, max_size):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def number_text(self):
        return self.choice(NUMBERS_AS_TEXT if self.random() < 0.7 else INVALID_NUMBERS)

    def moment(self):
        """Return a timestamp, usually near midnight to exercise day, hour and window boundaries."""
        day = self.choice([0, 0, 1, 1, 2, 7, 30, 55, 56, -1, -19758])
        offset = self.choice(
            [0, 0, -5, 5, 10, 30, 3600, self.randint(-20, 20), self.random() * 40]
        )
        return MONDAY + timedelta(
            days=day, seconds=offset, microseconds=self.choice([0, 0, 1, -1])
        )

    def session(self):
        visitor_ids = [None, "", "007", "7", *(f"v{n}" for n in range(40))]
        geo = {
            "country": self.choice(
                [None, "", "unknown", "Arland", "Arland", "Cézar", "Cézar"]
            ),
            "continent": self.choice(
                [None, "", "unknown", "Europe", "Europe", "Asia", "asia"]
            ),
            "city": self.choice(CITIES),
            "region": self.choice([None, 'the "north" \\ 😀']),
        }
        device = {
            "browser": self.choice([None, "unknown", "Fox", "(all)"]),
            "operating_system": self.choice([None, "Tux"]),
            "device_category": self.choice(
                [None, "desktop", "desktop", "mobile", "Mobile", ""]
            ),
        }
        if self.random() < 0.15:
            geo, device = {"continent": "Europe"}, None
        return {
            "visitor_id": "shared" if self.random() < 0.3 else self.choice(visitor_ids),
            "visit_id": self.maybe(self.choice(["1", "2", "3", ""])),
            "visit_start_time": self.choice(
                [
                    self.number_text(),
                    "4000000000.9",
                    str(int(self.moment().timestamp())),
                ]
            ),
            "visit_date": self.choice(DATES[:2] * 8 + DATES + INVALID_DATES),
            "geo": self.maybe(geo),
            "device": self.maybe(device),
        }

    def product(self):
        actions = ["view", "add", "checkout", "purchase", "Purchase", "refund", None]
        return {
            "product_action": self.choice(actions),
            "product_name": self.choice([None, 'a "mug" \\ 😀\n']),
            "product_sku": self.choice(SKUS),
            "product_category": self.choice([None, "unknown", "Home", "home"]),
            "product_price": self.number_text(),
        }

    def purchase(self):
        field_names = ("product_name", "sku", "category", "price")
        return dict(zip(field_names, list(self.product().values())[1:]))

    def hit(self):
        return {
            "hit_type": self.choice(["PAGE", "PAGE", "EVENT", "page", None]),
            "hit_time": self.number_text(),
            "products": self.some(self.product, 5),
        }

    def summary(self):
        durations = [None, -5, 0, 1, 100, 600_000, 600_001, 2**40 + 1]
        counts = {
            name: self.choice([None, -1, 0, 1, 3, 20, 70]) for name in _COUNT_FIELDS
        }
        return self.maybe(counts | {"total_time_on_page": self.choice(durations)})

    def with_copies(self, records):
        return records + self.sample(records, len(records) // 5)


_COUNT_FIELDS = ("num_hits", "num_pageviews", "num_events")
_EXPORT_KEYS = {
    "visitor_id": "fullVisitorId",
    "visit_id": "visitId",
    "visit_number": "visitNumber",
    "visit_start_time": "visitStartTime",
    "visit_date": "date",
    "geo": "geoNetwork",
    "operating_system": "operatingSystem",
    "device_category": "deviceCategory",
    "hit_type": "type",
    "hit_time": "time",
    "products": "product",
    "product_action": "productAction",
    "product_name": "v2ProductName",
    "product_sku": "productSKU",
    "product_category": "v2ProductCategory",
    "product_price": "productPrice",
}
_MESSAGE_KEYS = _EXPORT_KEYS | {"product_name": "name", "sku": "SKU"}


def _rename_keys(value, mapping):
    if isinstance(value, dict):
        return {
            mapping.get(key, key): _rename_keys(item, mapping)
            for key, item in value.items()
        }
    return (
        [_rename_keys(item, mapping) for item in value]
        if isinstance(value, list)
        else value
    )


def as_message(record):
    """Convert a ``session_events`` row to the JSON message schema."""
    payload = {
        key: record[key] for key in record if key not in ("message_id", "enqueued_at")
    }
    return _rename_keys(payload, _MESSAGE_KEYS)


def as_export_line(record):
    """Convert a ``raw_sessions`` row to the export schema."""
    return _rename_keys(
        {key: record[key] for key in record if key != "arrival_seq"}, _EXPORT_KEYS
    )


def generate_edge_case_tables(seed=1):
    rng = _RandomDataGenerator(seed)
    sessions = [
        {"arrival_seq": 3 * n - 50, **rng.session(), "hits": rng.some(rng.hit, 5)}
        for n in range(300)
    ]
    events = [
        {
            "message_id": 2 * n - 9,
            "enqueued_at": rng.moment(),
            **rng.session(),
            "visit_number": rng.choice([None, -1, 0, 1, 1, 2, 2, 3, 9]),
            "summary": rng.summary(),
            "purchases": rng.some(rng.purchase, 3),
        }
        for n in range(500)
    ]
    latencies = [
        None,
        -3.5,
        0.0,
        12.25,
        80.0,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    sends = [
        {
            "message_id": 3 * n,
            "producer": rng.choice(["main", "main", "other", ""]),
            "sent_at": rng.moment(),
            "latency_ms": rng.choice(latencies),
            "ok": rng.choice([True, True, True, False, None]),
        }
        for n in range(300)
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": rng.moment(),
            "account": rng.choice(["big", "big", "big", "Big", "small", ""]),
            "run_id": str(rng.randrange(25)),
            "analysis": rng.choice(["counts", "means"]),
            "epsilon": rng.maybe(Decimal(rng.choice(EPSILONS))),
            "delta": rng.maybe(Decimal(rng.choice(DELTAS))),
        }
        for n in range(400)
    ]
    documents = [
        json.dumps(as_message(record), indent=rng.choice([None, 1]))
        for record in events
    ]
    files = [
        bronze_file(f"{n}.json", text)
        | {"modified_at": rng.moment().replace(microsecond=0)}
        for n, text in enumerate(
            [*documents, *EDGE_CASE_JSON_OBJECTS, *MALFORMED_JSON, "", " ", None, "{}"]
        )
    ]
    files += [
        bronze_file(path, "{}") for path in ("Events/a", "events_old/a", "events/a/b/c")
    ]
    checkpoint = json.dumps({"last_run_ts": int(MONDAY.timestamp()) + 5})
    lines = [
        json.dumps(as_export_line(record), ensure_ascii=False) for record in sessions
    ]
    return {
        "raw_sessions": sessions,
        "session_events": rng.with_copies(events),
        "send_log": rng.with_copies(sends),
        "release_requests": requests,
        "geo_countries": COUNTRIES,
        "bronze_files": [*files, bronze_file("trigger/checkpoint.json", checkpoint)],
        "bronze_writes": [
            file | {"write_id": write_id, "arrived_at": file["modified_at"]}
            for write_id, file in enumerate(files)
        ],
        "export_lines": export(
            plain=[*lines, "", lines[0]],
            odd=[" \t\r", *EDGE_CASE_JSON_OBJECTS],
            blank=["", " "],
            one_stratum=["{}"],
            **{
                f"damaged_{n}": [lines[n], text, lines[n]]
                for n, text in enumerate(MALFORMED_JSON)
            },
        ),
    }
