"""Generic DataFrame operators that are independent of any source table."""
