"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames and documents how it handles null, empty and duplicate rows. Columns added
by an operator overwrite input columns of the same name. :mod:`porchlight.llm.queries` applies the operators to the
``documents``, ``pages`` and ``embeddings`` tables. Nothing else in the library imports this package.
"""
