"""Structured Streaming jobs over the trip-event topic.

The topic is ingested once: messages are parsed with a declared schema,
de-duplicated by message id with state bounded by a watermark on
``publish_time``, and appended to an events table through Spark's
exactly-once file sink; invalid messages go to a quarantine table the same
way. Downstream jobs read the events table as a stream.

Jobs whose result is a keyed table (latest event per trip, delivery counts,
hourly station counts) merge each micro-batch as a partial aggregate into a
batch log (``batch_log``); the table is the log folded by key, so it does not
depend on arrival order or on micro-batch boundaries, and a replayed batch is
skipped once committed.
"""
