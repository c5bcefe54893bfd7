"""Jobs over a folder of tables, each taking ``(spark, root, ...)`` with review defaults
for anything left out, and DuckDB SQL stating what several of them return."""
