"""Operators that turn a table of documents into language-model training data.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and, where
the docstring says so, ``source`` or ``lang``), runs as Spark jobs over all its
rows and whole texts, and states what nulls, empty texts and repeated rows do.
``queries`` holds the jobs that read a folder of tables.
"""
