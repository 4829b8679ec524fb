"""Column expressions shared by every layer: cleaning, strict casts,
exact rounding of decimal measures and calendar attributes.

They are written as Spark SQL expression text, handed to Spark in one
``selectExpr`` or ``expr`` call per projection, so they run inside
whole-stage code generation; none is a Python UDF.
"""
