"""Column-level helpers: typing casts, HTML escaping, UTC instants and row numbering."""
