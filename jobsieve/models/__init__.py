"""Model-based data quality checks, trained on the postings with Spark MLlib."""
