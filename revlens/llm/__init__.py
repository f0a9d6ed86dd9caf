"""Preparation of text corpora for language-model training.

Deduplication, filtering, decontamination and mixing of a ``documents`` table
(``doc_id``, ``text``, ``lang``, ``source``), each as a Spark job. Every
operator takes DataFrames and parameters; :mod:`revlens.llm.jobs` applies them
to the tables of one folder.

Shared conventions: ``doc_id`` identifies a document; rows are never dropped
because a text is null or empty, and a null text counts as an empty one. Only
the columns an operator names are read, so further columns never matter.
"""
