"""Generic DataFrame operators: reshaping, response selection, quality, constraints, graphs."""
