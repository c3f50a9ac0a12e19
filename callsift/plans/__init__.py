"""End-to-end jobs over the call tables.

Each job is a function of ``(spark, base_dir)``: it reads the tables it needs
from ``base_dir`` and returns its result as a DataFrame.
"""
