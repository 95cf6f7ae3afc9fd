"""Row-by-row Python reference implementation of the JSON rules, used to verify Spark output."""

import json
import re
from collections import defaultdict
from decimal import Decimal

PLACEHOLDER_VALUES = (None, "", "(not set)", "not available in demo dataset")
MISSING = object()


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse(raw_text):
    """Parse a JSON object, returning (document, None) or (None, rejection reason)."""
    if raw_text is None:
        return None, "unreadable"
    json_text = raw_text.removeprefix("\ufeff")
    try:
        value = json.loads(
            json_text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None, "not_json"
    return (value, None) if isinstance(value, dict) else (None, "not_object")


def compact(value):
    """Serialize a parsed value as compact JSON, preserving the original number formatting."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def at(value, *keys):
    for key in keys:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def text(value, absent=None):
    if value is MISSING:
        return absent
    if isinstance(value, bool):
        return json.dumps(value)
    return str(value) if isinstance(value, str) else None


def whole(value):
    is_numeric = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]{1,15}(\.[0-9]+)?", value
    )
    return int(Decimal(value)) if is_numeric else None


def integer(value, absent=None):
    if value is MISSING:
        return absent
    return int(Decimal(value)) if isinstance(value, RawJsonNumber) else whole(value)


def list_or_empty(value):
    return value if isinstance(value, list) else []


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def parse_event_files(tables):
    """Return a (file, document, rejection reason) tuple for each event file."""
    files = tables.records("bronze_files")
    event_files = [file for file in files if file["file_path"].startswith("events/")]
    return [(file, *parse(file["file_text"])) for file in event_files]


def flat_row(document):
    device = at(document, "device")
    category = at(device, "deviceCategory") if isinstance(device, dict) else device
    device_fields = map(
        text, (category, at(device, "browser"), at(device, "operatingSystem"))
    )
    return (
        text(at(document, "date"), "unknown"),
        text(at(document, "geoNetwork", "continent"), "unknown"),
        text(at(document, "geoNetwork", "country"), "unknown"),
        *("unknown" if value is None else value for value in device_fields),
        integer(at(document, "visitNumber"), 0),
        integer(at(document, "summary", "num_pageviews"), 0),
        integer(at(document, "summary", "num_events"), 0),
        integer(at(document, "summary", "total_time_on_page"), 0),
    )


def silver_rows(documents):
    return [row for row in map(flat_row, documents) if None not in row[:2]]


def bronze_silver_rows(tables):
    return silver_rows(
        document
        for _, document, rejection_reason in parse_event_files(tables)
        if not rejection_reason
    )


def parse_export_files(tables):
    """Return a mapping of file name to line ID to parsed session, 'blank' or 'bad'."""
    lines_by_file = defaultdict(dict)
    for line in tables.records("export_lines"):
        session, rejection_reason = parse(line["line_text"])
        is_blank = not line["line_text"].strip(" \t\r")
        lines_by_file[line["file_name"]][line["line_id"]] = (
            "blank" if is_blank else "bad" if rejection_reason else session
        )
    return lines_by_file


def accepted_sessions(tables):
    return {
        line_id: session
        for lines in parse_export_files(tables).values()
        if "bad" not in lines.values()
        for line_id, session in lines.items()
        if session != "blank"
    }


def has_city(session):
    return text(at(session, "geoNetwork", "city")) not in PLACEHOLDER_VALUES


def products(session):
    return [
        product
        for hit in list_or_empty(at(session, "hits"))
        for product in list_or_empty(at(hit, "product"))
    ]


def message(session, visit_number):
    """Build the expected feed message for an exported session."""

    def extract_text_fields(parent, *keys):
        return {key: text(at(parent, key)) for key in keys}

    hits = list_or_empty(at(session, "hits"))
    hit_types = [text(at(hit, "type")) for hit in hits]
    product_keys = ("v2ProductName", "productSKU", "v2ProductCategory", "productPrice")
    return {
        **extract_text_fields(
            session, "fullVisitorId", "visitId", "visitStartTime", "date"
        ),
        "visitNumber": visit_number,
        "geoNetwork": extract_text_fields(
            at(session, "geoNetwork"), "country", "continent", "city", "region"
        ),
        "device": extract_text_fields(
            at(session, "device"), "browser", "operatingSystem", "deviceCategory"
        ),
        "summary": {
            "num_hits": len(hits),
            "num_pageviews": hit_types.count("PAGE"),
            "num_events": hit_types.count("EVENT"),
            "total_time_on_page": sum(
                whole(text(at(hit, "time"))) or 0 for hit in hits
            ),
        },
        "purchases": [
            dict(
                zip(
                    ("name", "SKU", "category", "price"),
                    extract_text_fields(product, *product_keys).values(),
                )
            )
            for product in products(session)
            if at(product, "productAction") == "purchase"
        ],
    }
