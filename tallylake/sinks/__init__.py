"""Writers for files, catalog tables, databases and topics. Rows are always written from the executors."""
