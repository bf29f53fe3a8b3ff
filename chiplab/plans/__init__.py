"""Whole jobs over a folder of input tables: one function per named query.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults and
returns a lazy DataFrame; jobs that must leave files behind write them under
the session's shared folder (see :mod:`chiplab.session`).
"""
