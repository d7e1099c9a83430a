"""Table readers, page parsers and sinks."""
