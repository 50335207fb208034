"""Column expressions of the racing domain. All of them are native, and none fails on bad input."""
