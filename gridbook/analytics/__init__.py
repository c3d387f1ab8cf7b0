"""Reports and models over loaded registry tables. Each takes and returns DataFrames."""
