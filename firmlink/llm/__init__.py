"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

The rest of the library does not depend on this subpackage.
"""
