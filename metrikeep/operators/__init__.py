"""The library's business logic, implemented as DataFrame transformations.

Operators never modify tables. Calling one may eagerly run Spark jobs to measure the size of a
lookup table, detect skewed keys, or save an intermediate result to the shared checkpoint directory.
"""
