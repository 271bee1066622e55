"""Scalar SQL expression builders.

Every function here takes and returns Spark SQL expression strings, the same syntax that filters,
sort keys and fields use in a configuration. All of them are built-in expressions that run in the JVM.
"""
