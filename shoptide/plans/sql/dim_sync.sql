SELECT sink_table, pk, column_name, value FROM layer_dim_cells_rows
