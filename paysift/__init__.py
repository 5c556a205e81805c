"""paysift: Spark jobs that prepare and profile payment-transaction feeds.

Raw transaction files arrive as text lines.  The library turns them into a
typed table, cleans each delivered file on its own (blank terminals, unknown
customers, per-file amount trim), reports on data quality and label
distributions, and keeps a partitioned Parquet copy of the clean data current.

Layout:
    functions   column expressions (lenient parsing, hashing helpers)
    sources     readers for line tables, text files and storage listings
    operators   DataFrame -> DataFrame building blocks
    plans       named jobs over a table directory, including writing jobs
    streaming   file-arrival streams with checkpoints
"""

__version__ = "0.1.0"
