"""Column-level helpers: pure expressions over ``pyspark.sql.Column``.

Nothing here runs Python per row; each helper returns a built-in Spark
expression that stays inside whole-stage code generation.
"""
