"""The analyses, one module per dataset.

Public jobs take ``(spark, location, **parameters)`` and return a
DataFrame; the column logic they share is exposed as functions of
DataFrames so it can be reused on any source.
"""
