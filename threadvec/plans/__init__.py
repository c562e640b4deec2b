"""Jobs composed from the operators: profile building, search, publishing."""
