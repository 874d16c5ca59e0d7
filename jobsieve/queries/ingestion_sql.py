"""Ingestion queries in DuckDB SQL."""

from jobsieve.queries.common_sql import (
    parse_timestamp,
    json_number,
    json_text,
    strict_json,
    strip_whitespace,
    utc_date,
)
from jobsieve.schemas import BRONZE_FIELDS

_PAGINATION_CTES = f"""
attempts AS (
    SELECT *, {strict_json("body")} AS document FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY run_date, country, search_id, page ORDER BY request_id) <= 4
), answers AS (
    SELECT *, CASE
        WHEN http_status <> 200 OR json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'failed'
        WHEN coalesce(json_type(document, '$.results'), 'NULL') = 'NULL' THEN 'empty'
        WHEN json_type(document, '$.results') <> 'ARRAY' THEN 'failed'
        WHEN json_array_length(document, '$.results') = 0 THEN 'empty'
        ELSE 'accepted' END AS outcome
    FROM attempts WHERE http_status NOT IN (429, 500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY run_date, country, search_id, page ORDER BY request_id) = 1
), expected_pages AS (
    SELECT run_date, country, search_id, min(fetched_at) AS started_at, unnest([1, 2, 3, 4]) AS page
    FROM api_pages GROUP BY run_date, country, search_id
), steps AS (
    SELECT run_date, country, search_id, page, started_at, request_id,
        json_extract(document, '$.results[*]') AS entries,
        coalesce(outcome, CASE WHEN asked THEN 'failed' ELSE 'missing' END) AS outcome
    FROM expected_pages
    LEFT JOIN answers USING (run_date, country, search_id, page)
    LEFT JOIN (SELECT DISTINCT run_date, country, search_id, page, true AS asked FROM api_pages)
        USING (run_date, country, search_id, page)
), walk AS (
    SELECT *, bool_and(outcome = 'accepted')
        OVER (PARTITION BY run_date, country, search_id ORDER BY page) AS counts
    FROM steps
)"""

PAGINATION_SUMMARY = f"""
WITH {_PAGINATION_CTES}
SELECT run_date, country, search_id,
    count(*) FILTER (counts)::INTEGER AS pages_accepted,
    coalesce(sum(len([1 FOR e IN entries IF json_type(e) = 'OBJECT'])) FILTER (counts), 0)::BIGINT AS records,
    coalesce(arg_min(outcome, page) FILTER (NOT counts), 'page_limit') AS stop_reason
FROM walk GROUP BY ALL"""

INGESTION_COUNTS = f"""
SELECT run_date, country, count(search_id) AS fetches, coalesce(sum(records), 0)::BIGINT AS records
FROM (SELECT run_date, unnest(['us', 'gb', 'br', 'at']) AS country FROM api_pages GROUP BY run_date)
LEFT JOIN ({PAGINATION_SUMMARY}) USING (run_date, country)
GROUP BY ALL"""


def _display_name_sql(field: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{field}') IS DISTINCT FROM 'OBJECT' THEN record ->> '$.{field}'
        WHEN json_exists(record, '$.{field}.display_name') THEN record ->> '$.{field}.display_name'
        ELSE '' END"""


FETCHED_RECORDS = f"""
WITH {_PAGINATION_CTES}, records AS (
    SELECT *, unnest(entries) AS record, generate_subscripts(entries, 1) - 1 AS place FROM walk WHERE counts
)
SELECT request_id, place::INTEGER AS position, run_date,
    {json_text("record", "id")} AS id,
    {json_text("record", "title")} AS title,
    {_display_name_sql("company")} AS company,
    {json_text("record", "description")} AS description,
    {_display_name_sql("location")} AS location,
    CASE WHEN json_type(record, '$.location') IS DISTINCT FROM 'OBJECT' THEN record ->> '$.city'
        WHEN json_array_length(record, '$.location.area') > 0 THEN record ->> '$.location.area[#-1]'
        ELSE {_display_name_sql("location")} END AS city,
    {json_number("record", "salary_min")} AS salary_min,
    {json_number("record", "salary_max")} AS salary_max,
    {json_text("record", "redirect_url")} AS redirect_url,
    country AS _country, 'jobs_api' AS _source, started_at AS ingested_at, {json_text("record", "created")} AS created
FROM records WHERE json_type(record) = 'OBJECT'"""

LANDED_RECORDS = f"SELECT * EXCLUDE (created) FROM ({FETCHED_RECORDS})"

DELIVERED_FILES = f"""
files AS (
    SELECT object_key, modified_at, {strict_json("content")} AS document,
        json_type(document) IS DISTINCT FROM 'ARRAY' AS corrupt
    FROM bronze_files WHERE ends_with(object_key, '.json') AND {strip_whitespace("content")} <> ''
), file_entries AS (
    SELECT object_key, modified_at, unnest(entries) AS record, generate_subscripts(entries, 1) - 1 AS place
    FROM (SELECT *, json_extract(document, '$[*]') AS entries FROM files WHERE NOT corrupt)
), file_records AS (
    SELECT * FROM file_entries WHERE json_type(record) = 'OBJECT'
)"""

_TYPED_FIELDS = ", ".join(
    f"{(json_text if data_type == 'string' else json_number)('record', name)} AS {name}"
    for name, data_type in BRONZE_FIELDS.items()
)

SCANNED_RECORDS = f"""
WITH {DELIVERED_FILES}
SELECT object_key, false AS corrupt, {_TYPED_FIELDS} FROM file_records
UNION ALL BY NAME
SELECT object_key, corrupt FROM files WHERE corrupt"""

SCHEMA_DRIFT = f"""
WITH {DELIVERED_FILES}, fields AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM file_records
), typed AS (
    SELECT split_part(object_key, '/', 1) AS source, field, {utc_date("modified_at")} AS seen,
        lower(json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1'))) AS stored_type,
        CASE WHEN stored_type = 'varchar' THEN 'string'
            WHEN stored_type IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE stored_type END AS json_type
    FROM fields
)
SELECT source, field, json_type, count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen,
    CASE WHEN field NOT IN {tuple(BRONZE_FIELDS)} THEN 'unknown_field'
        WHEN json_type IN ('null', if(field LIKE 'salary%', 'number', 'string')) THEN 'ok'
        ELSE 'wrong_type' END AS status
FROM typed GROUP BY source, field, json_type"""

FRESH_POSTINGS = f"""
WITH created AS (
    SELECT *, {json_text(strict_json("extra"), "created")} AS created FROM bronze_postings
)
SELECT row_id, run_date, id, {utc_date(parse_timestamp("created"))} AS posted_date,
    (run_date - posted_date)::INTEGER AS age_days
FROM created WHERE age_days <= 21"""

REQUESTS_MADE = f"""
WITH {_PAGINATION_CTES}, reached AS (
    SELECT run_date, country, search_id, page, counts, entries, request_id AS settled_by FROM walk
    QUALIFY lag(counts, 1, true) OVER (PARTITION BY run_date, country, search_id ORDER BY page)
)
SELECT request_id, run_date, country, search_id, page::INTEGER AS page, http_status,
    if(counts AND request_id = settled_by, len([1 FOR e IN entries IF json_type(e) = 'OBJECT']), 0)::INTEGER AS records
FROM attempts JOIN reached USING (run_date, country, search_id, page)
WHERE request_id <= coalesce(settled_by, request_id)"""

IMPORTED_RECORDS = rf"""
WITH {DELIVERED_FILES}, dated AS (
    SELECT *, TRY_CAST(regexp_extract(object_key, '(^|/)(\d\d\d\d-\d\d-\d\d)[^/]*$', 2) AS DATE) AS run_date
    FROM file_entries WHERE object_key IN (SELECT object_key FROM file_records)
)
SELECT (run_date - DATE '1970-01-01') * 1_000_000_000_000
        + row_number() OVER (PARTITION BY run_date ORDER BY object_key, place) AS row_id, run_date,
    object_key AS bronze_key, {_TYPED_FIELDS}
FROM dated WHERE run_date IS NOT NULL QUALIFY json_type(record) = 'OBJECT'"""
