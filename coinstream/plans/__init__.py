"""Named jobs: each reads the stored tables under a folder and returns the result DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
pipeline's tables, plus keyword parameters with the dashboard's defaults.
"""
