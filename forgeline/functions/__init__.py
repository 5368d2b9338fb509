"""Column expressions: JSON fields and types, guarded casts, UTC calendar values, text helpers."""
