"""Preparation of text corpora for language-model training.

One module per operation.  Each offers a general function over any documents
table and a thin query function of ``(spark, folder)`` over the tables
``documents``, ``labels``, ``benchmark`` and ``pages`` of an input folder.
"""
