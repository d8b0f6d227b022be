"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame and column
names in, DataFrame or column out) and a job that applies it to the tables of a
data folder. Nothing outside this subpackage imports it.
"""
