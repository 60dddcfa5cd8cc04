"""Ready-made jobs over a folder of source extracts.

Every job takes ``(spark, folder)``: the session and the folder that holds
one ``<table>.parquet`` per source table, including ``column_catalog``.
Jobs that write create their own database for the run (named
``<purpose>_<token>``, stored below the session's shared checkpoint folder),
so repeated runs never collide and never touch tables of another run.
"""
