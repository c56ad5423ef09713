"""Jobs: each takes a SparkSession and a data folder and returns the result DataFrame.

A job reads the input tables it needs, composes operators into one logical
plan and, where its purpose is to keep results, stores them under the
session's shared folder.
"""
