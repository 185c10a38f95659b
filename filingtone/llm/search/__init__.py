"""BM25 search in exact integer arithmetic, using tiled matrix multiplication of query weights and document impacts."""
