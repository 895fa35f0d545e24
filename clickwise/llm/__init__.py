"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface;
``clickwise.llm.jobs`` applies them to a folder of tables.
"""
