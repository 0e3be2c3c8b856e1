"""General ``DataFrame -> DataFrame`` operators."""
