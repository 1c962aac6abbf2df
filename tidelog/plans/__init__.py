"""Named jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job is a function ``job(spark, base) -> DataFrame`` where ``base`` is
the folder holding one ``<table>.parquet`` dataset per table.  The jobs fix
the parameters of a concrete question (dump dates, positions, clocks); the
operators they call take those as arguments.
"""
