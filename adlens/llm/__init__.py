"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a table folder.
"""
