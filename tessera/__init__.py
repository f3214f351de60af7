"""tessera: workforce, finance and sales record processing as Spark DataFrame jobs.

The package is split by role:

* ``sources``   - reading tables under declared schemas and parsing loose JSON records;
* ``functions`` - reusable Column expressions (text clean-up, access decisions, money rounding);
* ``operators`` - DataFrame-to-DataFrame building blocks (row changes, quality rules,
  change-log replay, grant resolution, ordered sequences, hierarchies);
* ``plans``     - named jobs that read tables from a folder and return a result DataFrame;
* ``streaming`` - Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
