"""Jobs: read the tables under a root folder, compose operators, optionally write results.

Every job takes ``(spark, root, ...)`` and returns a lazy DataFrame. Parameters that
a scheduler would pass (a date, an hour, a quarter) default to a value derived from
the data, never from the clock. Jobs that persist results take a ``lake`` folder;
without one they only compute.
"""
