"""Readers and writers of landed tables: listing pages, records, inventory CSV, bucket report, outcome log, landed bytes."""
