"""Generic DataFrame operators, independent of any study's schema."""
