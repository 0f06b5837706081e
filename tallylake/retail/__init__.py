"""The retail warehouse: staging models, incremental loads, data tests, sales marts and downstream reports."""
