"""tunelake: Spark jobs that turn a music-streaming service's raw feeds into analysis-ready tables.

The package reads the song catalog and the activity log (JSON, CSV or Parquet), builds a star
schema under several loading policies, checks it, lays tables out for fast joins, and answers
listening, revenue, web-log and text questions. Every job is a DataFrame plan that Spark
optimises and distributes; nothing is pulled through the driver.

Subpackages:
    functions   column expressions (time conversions, coercions, hashing, parsing)
    sources     readers for catalog JSON, log JSON, CSV, delimited gzip text and file listings
    sinks       writers: quoted CSV, tab-separated bulk loads, partitioned Parquet, JDBC
    operators   reusable relational building blocks: ordering, merges, keys, top-k, checks, layouts
    plans       the jobs themselves: star schema, pipelines, sessions, benchmark, web log, text
    streaming   Structured Streaming versions of the log jobs
"""

__version__ = "0.1.0"
