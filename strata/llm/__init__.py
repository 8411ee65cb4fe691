"""Preparing text corpora for language-model training, as Spark jobs over whole tables.

Operators take a DataFrame and column names and return a DataFrame; `strata.llm.queries` applies
each to the tables of a folder. Texts are read whole, duplicates are found across the corpus
without comparing all pairs, and every operator survives lost executors, because intermediate
results live either in shuffles or in the shared folder named by `spark.checkpoint.dir`.
"""
