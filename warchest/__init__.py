"""warchest: web-archive manifest analytics on Spark.

Land listing pages, account and collection records into typed DataFrames, keep
a deduplicated inventory of archive files, reconcile it with a storage
destination, plan transfers, verify landed bytes and roll up transfer logs, in
batch and in Structured Streaming.
"""
