"""Column expressions. All are native, never raise on bad data, and ignore the session zone."""
