"""Strata: a fossil-occurrence warehouse on Apache Spark.

Raw tables (occurrences, sites, taxa, opinions, publications, intervals, time scales) are
staged, joined and published as analysis tables such as the diversity curve through time,
with data tests, incremental loads, type 2 history, ingest of landed API pages and streaming
jobs. Entry points live in `strata.jobs`; each takes a session and a folder of raw tables.
"""
