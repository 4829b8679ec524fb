"""DataFrame -> DataFrame operators of the warehouse.

* :mod:`staging`  cleans and types each raw table.
* :mod:`models`   builds the enriched views, dimensions and facts.
* :mod:`reports`  answers the analytical and dashboard questions.
* :mod:`quality`  raw checks and declared tests.
* :mod:`profile`  distributed profiling of any table.
* :mod:`approx`   sketch-based variants of reports for very large data.
* :mod:`learning` models that learn from past orders.
"""
