"""DataFrame -> DataFrame operators. Each works on tables and, where Spark allows, streams."""
