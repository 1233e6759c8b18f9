"""Batch jobs, one package per domain.

In each package, ``queries`` exposes the jobs as functions that take a SparkSession and a data directory, and
``expected`` defines the reference SQL that the tests compare their results against.
"""
