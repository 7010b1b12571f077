"""Column expressions: key text and fingerprints, periods, type conforming, CSV fields.

Everything here returns a ``Column`` built from built-in Spark functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""
