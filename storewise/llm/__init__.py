"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages or conversations;
``queries`` runs them on the tables of a folder.  Operators select the columns they
need by name, so further columns of the input, whatever their names, don't matter.
"""
