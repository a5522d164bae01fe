"""DataFrame operators. Each takes and returns DataFrames, stays lazy and uses
only Spark's built-in functions, so Catalyst sees and optimises the whole plan."""
