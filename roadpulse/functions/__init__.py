"""Column expressions: strict text parsing, UTC time, geometry and the binary message format."""
