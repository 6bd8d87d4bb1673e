"""Operators that transform DataFrames.

A *graph* is a table of distinct edges ``(u, v)`` with ``u < v``, as produced by ``simple_graph``. A
*matching* has the same schema. When an operator takes ``by``, those non-null grouping columns
identify independent graphs within one table, all of which are processed in the same Spark jobs.
"""
