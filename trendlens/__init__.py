"""trendlens: find what a dated article collection was about, on Spark.

The library cleans landed news exports into an article collection, builds
TF-IDF features over a date window, fits LDA topic models with MLlib and ranks
the articles most related to each topic with BM25, all as DataFrame jobs.

Layout:
    functions/  column expressions (cleaning, dates, tokens, formatting)
    sources/    table readers and writers (Parquet tables, export CSV)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs: read the tables of a data folder, return a result
    streaming/  Structured Streaming upkeep of the collection and live counts
"""

__version__ = "0.1.0"
