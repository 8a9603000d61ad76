"""Column expressions: lenient text reads, crash-time parsing, feature codes, byte and JSON decoding."""
