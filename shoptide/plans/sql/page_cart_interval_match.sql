SELECT p.msg_offset AS page_offset, c.msg_offset AS cart_offset, p.uid, p.item AS page_sku, c.sku_id AS cart_sku,
    epoch_ms(c.add_time) - p.ts_ms AS gap_ms
FROM log_pages p JOIN cart_add_facts_rows c ON c.user_id = p.uid
WHERE p.page_id = 'good_detail' AND p.uid IS NOT NULL
  AND epoch_ms(c.add_time) BETWEEN p.ts_ms - 5000 AND p.ts_ms + 5000
