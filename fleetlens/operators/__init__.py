"""DataFrame -> DataFrame operators the queries are built from."""
