"""wardflow: cohort screening and review worklists on Spark.

Select a cohort of patients by intersecting eligibility criteria, replicate its records into a
keyed Parquet store incrementally and safely, reduce each patient's history to its latest
state, and serve ranked, filterable review worklists with decisions and counts. Batch jobs and
Structured Streaming jobs share the same DataFrame operators.
"""

__version__ = "0.1.0"
