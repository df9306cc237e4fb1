"""Writers: delimited files, message topics, key-value stores, document indexes, JDBC, per-task writers."""
