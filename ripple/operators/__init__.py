"""DataFrame-to-DataFrame transforms: the analytics of the library.

Operators take DataFrames and parameters and return lazy DataFrames.  They
never create sessions, set masters or collect rows (iterative graph
algorithms fetch one convergence number per round).
"""
