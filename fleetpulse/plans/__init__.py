"""User-facing jobs composed from the operators, one function per report or table."""
