"""Incremental jobs that process new files, update their tables and exit, intended to run on a schedule.

Rows reach the warehouse hours to weeks late with no known upper bound, so no job uses a watermark: results are
tables that later batches correct. Simple aggregations use Spark's state store. Jobs that join, sort or
deduplicate keep their state in tables sorted by key. Each batch reads only the state for its own keys, and
hot key detection runs on the batch alone.

Each job streams one table. Other tables are read in their current state when a streamed row is processed.
"""
