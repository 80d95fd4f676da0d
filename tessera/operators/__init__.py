"""DataFrame -> DataFrame operators: keywords, neighbours, matrix and graph work."""
