"""Queries over a folder of landed tables (batch), publishing jobs (jobs), dataset maintenance
(maintenance), and SQL statements of each query's result (sql/), used by the tests."""
