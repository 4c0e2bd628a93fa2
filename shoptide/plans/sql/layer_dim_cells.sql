-- Final dimension cells: the last write to each attribute.
SELECT sink_table, pk, column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, pk, column_name
                                 ORDER BY ts_s DESC, source_rank DESC, msg_offset DESC) AS rn
    FROM layer_dim_changes_rows
) WHERE rn = 1
