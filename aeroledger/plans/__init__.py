"""Compositions of the jobs over a folder of raw extracts: the warehouse and its named queries."""
