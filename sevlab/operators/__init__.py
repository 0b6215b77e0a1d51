"""DataFrame operators: each takes a DataFrame (plus column names and
parameters) and returns a DataFrame, leaving the physical plan to Catalyst."""
