"""Table-level operators: lazy ``DataFrame -> DataFrame`` functions.

Operators never collect, cache or change session settings; they compose with
``DataFrame.transform`` and leave physical planning to Catalyst.
"""
