"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; the
modules of :mod:`loadsentry.llm.jobs` apply them to the tables below a data
folder. Nothing outside this subpackage imports it.
"""
