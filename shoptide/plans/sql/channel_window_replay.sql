SELECT * FROM channel_window_stream_rows
