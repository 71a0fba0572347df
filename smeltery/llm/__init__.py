"""Prepare language model training data from web pages, documents and conversations.

Nothing else in the library imports this package, so it and its extra dependencies are optional for a data lake.

The operators share these conventions. They append their output columns to the input rows, replacing any
input column with the same name. Offsets are in code points, and end offsets are exclusive.
Rows with the same ``doc_id`` and content are treated as one document and all receive the same result.
"""
