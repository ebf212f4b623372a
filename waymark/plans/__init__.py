"""Batch analyses, organised as one package per subject area.

Each package contains DataFrame transformations, a ``queries`` module that runs them against a directory
of source tables, and a ``sql`` directory with equivalent reference queries for the tests.
"""
