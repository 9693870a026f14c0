"""The jobs: each takes a SparkSession and a source folder (or Tables) and returns a DataFrame."""
