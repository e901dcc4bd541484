"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames with ``doc_id`` and ``text`` (and ``lang`` or
``source`` where its docstring says so) and works on all rows and whole texts.
Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``,
so a lost executor costs a task, not the job.
"""
