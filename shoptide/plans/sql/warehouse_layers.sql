-- Shared layers of the oracle SQL: parsed, de-duplicated log records and
-- change records over the raw topic tables (DuckDB dialect).  Each query's
-- oracle SQL is appended to this WITH list.
log_distinct AS (
    SELECT min(msg_offset) AS msg_offset, value FROM app_log WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT msg_offset, value FROM app_log WHERE value IS NULL
),
log_json AS (
    SELECT msg_offset, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM log_distinct
),
log_checked AS (
    SELECT msg_offset, value, j,
        coalesce(
            j IS NOT NULL AND json_type(j) = 'OBJECT'
            AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
            AND coalesce(len(json_keys(j, '$.common')) = len(list_distinct(json_keys(j, '$.common'))), true)
            AND coalesce(len(json_keys(j, '$.page')) = len(list_distinct(json_keys(j, '$.page'))), true)
            AND coalesce(len(json_keys(j, '$.start')) = len(list_distinct(json_keys(j, '$.start'))), true)
            AND coalesce(len(json_keys(j, '$.err')) = len(list_distinct(json_keys(j, '$.err'))), true)
            AND json_type(j, '$.common.mid') = 'VARCHAR'
            AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
            AND (json_type(j, '$.start') = 'OBJECT' OR json_type(j, '$.page') = 'OBJECT'),
            false) AS valid
    FROM log_json
),
log_raw_records AS (
    SELECT msg_offset, j,
        CASE WHEN json_type(j, '$.start') = 'OBJECT' THEN 'start' ELSE 'page' END AS kind,
        json_extract_string(j, '$.common.mid') AS mid,
        json_extract_string(j, '$.common.uid') AS uid,
        json_extract_string(j, '$.common.is_new') AS is_new_raw,
        json_extract_string(j, '$.common.ch') AS ch,
        json_extract_string(j, '$.common.vc') AS vc,
        json_extract_string(j, '$.common.ar') AS ar,
        CAST(json_extract(j, '$.ts') AS BIGINT) AS ts_ms,
        epoch_ms(CAST(json_extract(j, '$.ts') AS BIGINT)) AS ts,
        coalesce(json_type(j, '$.err') = 'OBJECT', false) AS has_err
    FROM log_checked WHERE valid
),
log_anchors AS (
    SELECT DISTINCT mid,
        first_value(CASE WHEN is_new_raw = '1' THEN CAST(ts AS DATE) ELSE CAST(ts AS DATE) - 1 END)
            OVER (PARTITION BY mid ORDER BY ts_ms, msg_offset) AS anchor_day
    FROM log_raw_records
),
log_records AS (
    SELECT r.*, CAST(r.ts AS DATE) AS day,
        CASE WHEN r.is_new_raw = '1' AND CAST(r.ts AS DATE) <> a.anchor_day THEN '0' ELSE r.is_new_raw END AS is_new
    FROM log_raw_records r JOIN log_anchors a USING (mid)
),
log_pages AS (
    SELECT msg_offset, mid, uid, ch, vc, ar, is_new, is_new_raw, ts, ts_ms, day, has_err,
        json_extract_string(j, '$.page.page_id') AS page_id,
        json_extract_string(j, '$.page.last_page_id') AS last_page_id,
        json_extract_string(j, '$.page.item') AS item,
        json_extract_string(j, '$.page.item_type') AS item_type,
        TRY_CAST(json_extract_string(j, '$.page.during_time') AS BIGINT) AS during_time,
        json_extract_string(j, '$.page.last_page_id') IS NULL AS is_entry,
        j
    FROM log_records WHERE kind = 'page'
),
change_distinct AS (
    SELECT 'changes' AS source, min(msg_offset) AS msg_offset, value FROM db_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL SELECT 'changes', msg_offset, value FROM db_changes WHERE value IS NULL
    UNION ALL SELECT 'snapshot', min(msg_offset), value FROM db_snapshot WHERE value IS NOT NULL GROUP BY value
    UNION ALL SELECT 'snapshot', msg_offset, value FROM db_snapshot WHERE value IS NULL
),
change_json AS (
    SELECT source, msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM change_distinct
),
change_checked AS (
    SELECT source, msg_offset, j,
        coalesce(
            j IS NOT NULL AND json_type(j) = 'OBJECT'
            AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
            AND coalesce(len(json_keys(j, '$.data')) = len(list_distinct(json_keys(j, '$.data'))), true)
            AND coalesce(len(json_keys(j, '$.old')) = len(list_distinct(json_keys(j, '$.old'))), true)
            AND json_type(j, '$.database') = 'VARCHAR'
            AND json_type(j, '$.table') = 'VARCHAR'
            AND json_type(j, '$.type') = 'VARCHAR'
            AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
            AND json_type(j, '$.data') = 'OBJECT',
            false) AS ok
    FROM change_json
),
changes AS (
    SELECT source, msg_offset,
        json_extract_string(j, '$.database') AS database,
        json_extract_string(j, '$.table') AS table_name,
        json_extract_string(j, '$.type') AS type,
        CAST(json_extract(j, '$.ts') AS BIGINT) AS ts_s,
        make_timestamp(CAST(json_extract(j, '$.ts') AS BIGINT) * 1000000) AS ts,
        json_extract(j, '$.data') AS data,
        CASE WHEN json_type(j, '$.old') = 'OBJECT' THEN json_extract(j, '$.old') END AS old
    FROM change_checked WHERE ok
),
shop_changes AS (
    SELECT * FROM changes WHERE source = 'changes' AND database = 'shop'
)
