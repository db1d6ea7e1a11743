"""Ready-made jobs over a folder of the shop's Parquet tables.

Each job takes ``(spark, base)`` -- ``base`` being the folder holding
``order_events.parquet``, ``topic_messages.parquet`` and the other tables --
plus keyword parameters, and returns a DataFrame.  Jobs that write (topic
folders, monthly tables, stream outputs) write under the session's
checkpoint folder and return what they read back.
"""
