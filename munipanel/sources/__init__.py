"""Reading raw inputs and storing tables, reports and models."""
