"""Column expressions: identifier splitting and RDF term formatting."""
