"""Jobs and reports, organized by domain.

Each module provides DataFrame transformations, which apply the logic to raw input rows, and named
queries, which take `(spark, data_dir)`, run those transformations on a directory of input tables
and return the result. A `.sql` file next to a module defines the expected result of the query with
the same name; see `index`.
"""
