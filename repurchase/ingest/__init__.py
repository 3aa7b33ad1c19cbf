"""Ingestion of CSV exports into the transaction table, plus audits and maintenance of the topic and table."""
