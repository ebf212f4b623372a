"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and a null ``doc_id`` as a regular id value;
* each row is a separate document, even if its id or the entire row is duplicated;
* other columns pass through, but an output column overwrites any input column of the same name;
* texts are never truncated, and empty input produces empty output.
"""
