"""DataFrame -> DataFrame building blocks of the article jobs."""
