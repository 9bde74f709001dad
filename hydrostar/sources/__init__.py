"""Table definitions and storage backends: Parquet directories, stores and databases."""
