"""shoplens: shop, log and rating analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   readers and writers (Parquet tables, text, delimited files, JSON,
                catalog tables, JDBC, wide-column cell tables, topic records).
* ``functions`` column expressions used by many jobs (time parsing, splitting
                with JVM rules, packed ``name=value`` records, registered SQL
                functions).
* ``operators`` relational building blocks that Spark has no single call for
                (optional filters, per-group top-n, cogroup, pair joins, range
                lookups, exact sampling, custom partition placement).
* ``plans``     the analytics jobs themselves, one module per subject.
* ``streaming`` Structured Streaming versions of the message jobs.
"""

__version__ = "0.1.0"
