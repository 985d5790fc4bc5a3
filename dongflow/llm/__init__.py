"""Preparing text corpora for language-model training, one operator per module.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) or of
vectors and returns a DataFrame. ``queries`` holds the same operators as
functions of ``(spark, folder)``. Nothing else in the library imports this
subpackage.
"""
