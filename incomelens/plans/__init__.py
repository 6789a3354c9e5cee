"""End-to-end jobs. Each takes a SparkSession and the location of the input tables."""
