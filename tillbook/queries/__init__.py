"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the operators and jobs over the full tables with default settings. A job's books, outbox
and exports are written to a new scratch directory, so each query is a dry run with no persistent
side effects.
"""
