"""Jobs that compose sources and operators: builds, refreshes and reports.

:mod:`build` turns raw tables into the staged, intermediate and mart
layers as lazy DataFrames; :mod:`jobs` exposes one ``(spark, source_dir)``
function per query; :mod:`refresh` runs and stores whole warehouse runs.
"""
