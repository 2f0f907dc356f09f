"""Structured Streaming jobs that update tables incrementally as files arrive.

Late CRM lines are never dropped, so none of these jobs uses a watermark. State that grows with the
number of deals is stored in Parquet tables or RocksDB, not on the heap. The ``sql`` folder holds
the DuckDB reference queries that the tests compare the final results against.
"""
