"""Normalise the wide sales log into seven tables, and denormalise them back into the log."""
