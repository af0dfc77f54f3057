"""reelhouse: a Spark-native warehouse for video viewership feeds.

Raw pulls of a video-hosting account (media metadata, lifetime counters,
daily statistics, retention curves, viewing sessions and visitor profiles)
are typed and merged into silver tables, modelled into a star schema of
three dimensions and four facts, and answered as ordinary DataFrame and SQL
queries.  Every operator takes and returns DataFrames so Catalyst plans the
whole job; only the remote-feed fetchers cross into Python workers.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
