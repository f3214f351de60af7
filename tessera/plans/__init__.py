"""Named jobs.  Each public job function takes ``(spark, root)`` where ``root`` is the
folder holding the input tables, and returns a DataFrame.  The DataFrame-level core of
each job is exposed separately (``*_of`` functions) so it can be composed with
``DataFrame.transform``.  Reference SQL constants (``*_SQL``) state the same result in
plain SQL over tables named as in the folder; the test suite runs them in DuckDB."""
