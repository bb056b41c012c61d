"""Generic DataFrame operators: profiling, ordering, integrity and graphs."""
