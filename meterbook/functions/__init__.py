"""Column expressions shared by sources and operators. None of them uses a Python UDF."""
