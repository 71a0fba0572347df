"""Ready-made reports. Each takes a session and the folder that holds the input tables.

Beside each module, ``<module>_sql`` states the same reports in DuckDB SQL as an independent check.
"""
