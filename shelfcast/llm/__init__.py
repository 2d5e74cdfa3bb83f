"""Prepare text for language-model training: filter, deduplicate, pseudonymise, tokenise, pack and archive it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on them.
"""
