"""Writers: records to the log, report documents to the report store."""
