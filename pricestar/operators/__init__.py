"""Table operators: staging, keys, dimensions, facts, checks and analyses."""
