WITH w AS (
    SELECT msg_offset, mid, ts, ts_ms,
        max(ts_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm_ms
    FROM log_records
)
SELECT msg_offset, mid, ts, epoch_ms(wm_ms) AS watermark, wm_ms - ts_ms AS lag_ms
FROM w
WHERE wm_ms IS NOT NULL AND ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 <= wm_ms
