"""Ready-made jobs and reports for a capture setup around one source table, ``public.customers``.

Each takes a session and ``sf_dir``, the folder with the setup's Parquet tables (see ``dataset``), and returns a
DataFrame. Those that store something do so in a scratch folder under ``spark.checkpoint.dir``. They also serve as
worked examples of the operators, which take any key and row shape.
"""
