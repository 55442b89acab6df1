"""Jobs: each function reads the input tables of one folder and returns the
result DataFrame of one report, dictionary, profile or graph job.

Every job has the signature ``job(spark, tables_dir, **params)``.  Jobs
with a side output (a report file, a store snapshot) take the target as a
parameter and otherwise write a fresh folder under the session's checkpoint
folder.
"""
