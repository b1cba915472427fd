"""Jobs over a data folder: each function takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the
tables of the folder with declared schemas, derive the shared layers once per
plan (:class:`tidewatch.plans.layers.Layers`) and compose the operators.
"""
