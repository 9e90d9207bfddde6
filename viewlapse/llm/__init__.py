"""Operators that turn a document table into training data for language models.

Each module holds one operator with a general DataFrame interface;
:mod:`viewlapse.llm.queries` applies them to a folder of tables.
"""
