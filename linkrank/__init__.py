"""linkrank: link-graph analytics for wiki dumps on Spark.

The package reads wiki XML pages (one page per line), extracts and cleans their
``[[links]]``, resolves them into a directed page graph, ranks the pages with an
iterated damped PageRank and reports the top pages by title.  Around that core
it offers graph analyses (components, HITS, k-cores, triangles, ...), reports
over an edit feed (batch and Structured Streaming) and tab-separated state
readers and writers.

Every operator is a plain function from DataFrames to DataFrames built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
whole job.
"""

__version__ = "0.1.0"
