SELECT c.msg_offset,
    CASE WHEN NOT c.valid THEN 'dirty' ELSE r.kind END AS kind,
    r.mid, r.uid, r.ts, r.is_new,
    coalesce(r.has_err, false) AS has_err,
    CAST(CASE WHEN r.kind = 'page' THEN coalesce(json_array_length(json_extract(c.j, '$.displays')), 0) ELSE 0 END AS INTEGER) AS n_displays,
    CAST(CASE WHEN r.kind = 'page' THEN coalesce(json_array_length(json_extract(c.j, '$.actions')), 0) ELSE 0 END AS INTEGER) AS n_actions
FROM log_checked c LEFT JOIN log_records r USING (msg_offset)
