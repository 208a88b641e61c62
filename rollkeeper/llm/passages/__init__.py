"""Substring deduplication by seeding, collinear chaining and alignment.

``repeats`` provides the two operators, and ``seeds``, ``chaining`` and ``alignment`` implement their steps.
``holders`` and ``extension`` continue the search when a seed's first occurrence yields no passage. ``excerpts``
prunes chains that cannot yield a passage before alignment, and ``packing`` defines how words are serialized
between steps.
"""
