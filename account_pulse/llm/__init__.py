"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation and packing.

Operators read only the columns named in their arguments, so other columns can have any name.
``queries`` applies each operator to a data folder. Nothing else in the library depends on this package.
"""
