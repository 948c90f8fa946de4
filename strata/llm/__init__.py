"""Preparing text, chats and vectors for training language models.

Each module holds one operator that takes and returns DataFrames or columns;
``strata.llm.jobs`` applies them to a folder of tables.
"""
