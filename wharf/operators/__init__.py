"""Data operations built from Spark DataFrame operators."""
