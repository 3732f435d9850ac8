"""Structured Streaming jobs over the change feed and the run history.

The item and gap tables are kept in buckets of their key and replaced bucket by bucket (see
``keyed_table``). The other jobs apply stateless per-row work and write through Spark's file sink, whose commit log makes each micro-batch exactly-once: after
a restart from the same checkpoint, a batch is either fully visible or re-run, never
half or twice. The published table is then an order-independent merge over the
committed rows (greatest commit order per key, distinct change ids per group), so batch
boundaries, late arrivals and redelivered copies cannot change it.
"""
