SELECT file_format, order_changes.*
FROM unnest(['parquet', 'orc', 'csv', 'json']) AS formats(file_format), order_changes
