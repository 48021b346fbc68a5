"""Column expressions used by the operators: cleaning, calendar and labels."""
