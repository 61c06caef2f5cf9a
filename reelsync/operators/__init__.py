"""DataFrame -> DataFrame operators: row mappings, relational steps, reshaping and change logic.

They work on batch and streaming DataFrames alike unless noted.
"""
