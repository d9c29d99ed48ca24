"""Structured Streaming versions of the history upsert and its derived tables.

Every stream reads landed files with a declared schema, runs with a
checkpoint under the session's shared checkpoint folder, and writes each
result as a numbered, complete table version named after the micro-batch,
so a replayed batch finds its version already written and changes nothing.
"""
