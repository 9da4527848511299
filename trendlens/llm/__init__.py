"""Jobs that turn a document collection into language-model training data.

Each module holds one operator, a function from DataFrame to DataFrame, and
beside it the job that applies the operator to the ``documents`` or
``conversations`` table of a data folder.
"""
