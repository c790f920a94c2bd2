"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of one folder.
"""
