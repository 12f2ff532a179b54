"""Column expressions. Arguments typed `str` are column names."""
