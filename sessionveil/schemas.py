"""Explicit schemas. Nothing is inferred, which prevents schema drift between runs."""

GEO_SCHEMA = "struct<country: string, continent: string, city: string, region: string>"
DEVICE_SCHEMA = (
    "struct<browser: string, operating_system: string, device_category: string>"
)
SUMMARY_SCHEMA = (
    "struct<num_hits: bigint, num_pageviews: bigint, num_events: bigint,"
    " total_time_on_page: bigint>"
)
PURCHASES_SCHEMA = (
    "array<struct<product_name: string, sku: string, category: string, price: string>>"
)
PRODUCT_SCHEMA = (
    "struct<product_action: string, product_name: string, product_sku: string,"
    " product_category: string, product_price: string>"
)
HITS_SCHEMA = f"array<struct<hit_type: string, hit_time: string, products: array<{PRODUCT_SCHEMA}>>>"

# A raw session with all its hits, as received by the feed.
SESSION_SCHEMA = f"""struct<
    visitor_id: string, visit_id: string, visit_start_time: string, visit_date: string,
    geo: {GEO_SCHEMA}, device: {DEVICE_SCHEMA}, hits: {HITS_SCHEMA}>"""

# Same fields and order as SESSION_SCHEMA, with the field names used in export lines.
EXPORT_LINE_SCHEMA = """struct<
    fullVisitorId: string, visitId: string, visitStartTime: string, date: string,
    geoNetwork: struct<country: string, continent: string, city: string, region: string>,
    device: struct<browser: string, operatingSystem: string, deviceCategory: string>,
    hits: array<struct<type: string, time: string, product: array<struct<
        productAction: string, v2ProductName: string, productSKU: string,
        v2ProductCategory: string, productPrice: string>>>>>"""

# A summarised session with its visit number.
SUMMARISED_SESSION_SCHEMA = f"""struct<
    visitor_id: string, visit_id: string, visit_number: bigint, visit_start_time: string,
    visit_date: string, geo: {GEO_SCHEMA}, device: {DEVICE_SCHEMA}, summary: {SUMMARY_SCHEMA},
    purchases: {PURCHASES_SCHEMA}>"""

# Same fields and order as above, with the field names used in JSON messages and Bronze documents.
MESSAGE_SCHEMA = f"""struct<
    fullVisitorId: string, visitId: string, visitNumber: bigint, visitStartTime: string,
    date: string,
    geoNetwork: struct<country: string, continent: string, city: string, region: string>,
    device: struct<browser: string, operatingSystem: string, deviceCategory: string>,
    summary: {SUMMARY_SCHEMA},
    purchases: array<struct<name: string, SKU: string, category: string, price: string>>>"""

SILVER_SCHEMA = (
    "date string, continent string, country string, device string, browser string, os string,"
    " visit_number bigint, num_pageviews bigint, num_events bigint, total_time_on_page bigint"
)
SILVER_COLUMNS = tuple(field.split()[0] for field in SILVER_SCHEMA.split(","))

# The input tables, each stored as <name>.parquet in one data folder.
TABLE_SCHEMAS = {
    "raw_sessions": (
        "arrival_seq bigint, visitor_id string, visit_id string, visit_start_time string,"
        f" visit_date string, geo {GEO_SCHEMA}, device {DEVICE_SCHEMA}, hits {HITS_SCHEMA}"
    ),
    "export_lines": "line_id bigint, file_name string, line_text string",
    "session_events": (
        "message_id bigint, enqueued_at timestamp, visitor_id string, visit_id string,"
        " visit_number bigint, visit_start_time string, visit_date string,"
        f" geo {GEO_SCHEMA}, device {DEVICE_SCHEMA}, summary {SUMMARY_SCHEMA}, purchases {PURCHASES_SCHEMA}"
    ),
    "bronze_files": "file_path string, modified_at timestamp, file_text string",
    "bronze_writes": (
        "write_id bigint, arrived_at timestamp, file_path string, modified_at timestamp,"
        " file_text string"
    ),
    "send_log": (
        "message_id bigint, producer string, sent_at timestamp, latency_ms double, ok boolean"
    ),
    "release_requests": (
        "request_id bigint, requested_at timestamp, account string, run_id string,"
        " analysis string, epsilon decimal(9,3), delta decimal(13,12)"
    ),
    "geo_countries": "country string, continent string",
}
