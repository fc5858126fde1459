"""DataFrame → DataFrame operators: current-data rules, row changes, partition replacement."""
