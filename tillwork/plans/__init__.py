"""Reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Most reports have a `.sql` file of the same name alongside them. It holds a DuckDB reference query
written for clarity rather than scale, and the tests compare the report's output against it.
"""
