"""Analytical jobs, one module per subject area.

Each job is a function of DataFrames returning a DataFrame; a matching
``run_<job>(spark, root)`` reads its inputs from a data set folder.
"""
