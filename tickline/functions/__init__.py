"""Column expressions shared by the operators: returns, time buckets, parsing, ticker keys."""
