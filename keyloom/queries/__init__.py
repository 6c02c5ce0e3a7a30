"""Every job as a ready-made run over one data folder.

Each query takes a session and the folder, lays the tables out as its job expects them (text files, keyed tables or
arriving files), runs the job in a fresh part of the shared folder and returns what the job produced. The ``*_SQL``
constant beside a query states the same result in DuckDB's SQL, and the tests hold the two together.
"""
