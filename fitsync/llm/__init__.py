"""Operators that prepare a text corpus for language model training.

Every operator except ``vector_codes`` takes a DataFrame with a string column ``text``; most also
identify rows by ``doc_id``. Operator-specific behavior is documented in each docstring. These
conventions apply to all of them:

* Null text is treated as empty. Text is never truncated.
* Each row is a separate document, even if its id is null or duplicated.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""
