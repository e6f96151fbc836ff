"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, an operator reads the columns ``doc_id`` (an integer) and ``text``, and ignores all
others regardless of name. Operators named ``drop_...`` or ``cut_...`` preserve the input columns. Empty input
produces an empty result with the usual schema. Texts are always processed in full, without truncation.
"""
