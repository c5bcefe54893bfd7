"""fundlens: portfolio analytics and security-master loads on Apache Spark.

Subpackages:

* ``sources`` — reading stored tables, documents and files; writing loads.
* ``functions`` — column expressions and per-key patterns shared by operators.
* ``operators`` — the analytics and load operators, DataFrame in, DataFrame out.
* ``plans`` — jobs over a folder of tables, with review defaults.
* ``streaming`` — incremental loads of arriving vendor files.
"""
