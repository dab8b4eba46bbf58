"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. They preserve every input row and column, except that
added columns overwrite existing columns of the same name. Ids are integers, and a smaller id is
treated as earlier. Rows with a null id are excluded from comparisons between rows. Intermediate
results are materialized as tables under `spark.checkpoint.dir`, so they survive executor loss.
"""
