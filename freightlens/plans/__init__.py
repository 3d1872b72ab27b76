"""Domain jobs built from the operators and column factories."""
