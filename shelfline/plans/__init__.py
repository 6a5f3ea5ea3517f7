"""Product catalog jobs.

Each module exposes its logic as functions over DataFrames and stores. An entry point taking
``(spark, sf_dir)`` runs the job on a directory of exported tables, writing only to scratch space,
and a ``.sql`` file of the same name defines the expected result for the tests.
"""
