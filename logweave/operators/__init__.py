"""DataFrame operators: numbering, lookups, dedup, profiles, triples, traversals, analytics, sketches, graph algorithms."""
