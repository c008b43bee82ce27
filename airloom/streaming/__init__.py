"""Structured Streaming jobs that run the hourly processing incrementally as data arrives.

State that can expire is kept in Spark's state store under a watermark. Aggregates that must accept arbitrarily
late data are kept in the output table, and each micro-batch is merged into the affected date partitions. In
both cases rows are pre-aggregated before the state is updated, which mitigates skew from hot keys.
"""
