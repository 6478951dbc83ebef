"""Built-in reports and dry runs.

Every query in this package takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is
either a warehouse or a directory with a plain ``<table>.parquet`` export of each table; queries
that read landing files or consume a stream require exports. Time-dependent queries also take
``as_of`` or ``now``.

``data_dir`` is never modified. Jobs that write run against a copy in the session's shared
directory and return their results from that copy.
"""
