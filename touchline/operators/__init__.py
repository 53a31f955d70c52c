"""DataFrame operators of the attribution model.

Core operators return typed, unordered frames; the ``*_report`` functions add
the report ordering and text labels on top of them.
"""
