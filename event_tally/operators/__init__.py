"""DataFrame -> DataFrame steps of the counting jobs.

Every operator works on batch and streaming DataFrames alike unless its
docstring says otherwise, and keeps to built-in Column expressions so the
whole chain stays inside whole-stage code generation.
"""
