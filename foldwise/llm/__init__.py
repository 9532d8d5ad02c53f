"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both may
contain duplicates and nulls, and other columns may have any name. ``queries`` applies each operator
to the standard tables. The rest of the library does not depend on this subpackage.
"""
