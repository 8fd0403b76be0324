"""Spark jobs that prepare text corpora for training language models.

Every job takes DataFrames and returns DataFrames.  The subpackage stands
alone: nothing else in the library imports it.
"""
