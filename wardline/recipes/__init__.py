"""Short example queries that each apply one operator to the clinical tables.

They cover common use cases and show how to call the operators. Like the plans, they take
``(spark, data_dir)``, and ``<module>_sql`` provides DuckDB SQL reference queries for the tests.
"""
