"""Column expressions for seeded hashing and the ``id,id`` line format."""
