"""Built-in reports.

Each public function takes a SparkSession and the source table directory, and returns a DataFrame.
Reports that write data use a new scratch directory and return the data read back from it. Each
module's ``*_sql`` counterpart defines the equivalent DuckDB reference queries for the tests.
"""
