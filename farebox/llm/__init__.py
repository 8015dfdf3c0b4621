"""Operators that turn raw web text into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` holds
the jobs that apply them to the ``documents``, ``pages``, ``labels`` and
``benchmark`` tables of a data folder.
"""
