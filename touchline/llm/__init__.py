"""Operators that turn raw text, pages and vectors into language-model training data.

Each module holds one operator; ``queries`` applies them to the stored tables.
The rest of the library does not depend on this subpackage.
"""
