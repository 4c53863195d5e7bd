"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the query functions at the end of
each module apply one operator to a whole stored table.
"""
