"""feedlens: Spark jobs for social-post activity feeds.

Three feeds describe each post: the post itself ("pin"), where and when it was
posted ("geo") and the account behind it ("user").  The package lands, cleans,
streams, samples, publishes and reports on those feeds with the DataFrame and
Structured Streaming APIs, so every step is planned by Catalyst and runs on
the cluster.

Subpackages:
    functions  -- Column -> Column building blocks (parsing, sentinels, bands)
    operators  -- DataFrame -> DataFrame steps (cleaning, joins, ranking, medians)
    sources    -- landed topic files, source tables, sampling and publishing
    plans      -- the reports and batch jobs users run
    streaming  -- stream ingestion, replay, resume and running aggregates
"""

__version__ = "0.1.0"
