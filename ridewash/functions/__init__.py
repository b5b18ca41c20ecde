"""Column expression builders: every function returns a ``Column``.

They compile to built-in Catalyst expressions, so they run inside
whole-stage code generation with no Python evaluation.
"""
