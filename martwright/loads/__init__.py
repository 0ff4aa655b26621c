"""Load source files into the dimension, fact and order tables."""
