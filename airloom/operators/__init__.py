"""DataFrame transformations. None depends on the current time or loops over stations.

Keys can be heavily skewed, so deduplication uses aggregation, which combines duplicates map-side before
the shuffle. Window functions run only on series already reduced to one row per hour, so partition size
is bounded by the time range, regardless of network size or how often a reading was resent.
"""
