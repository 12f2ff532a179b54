"""Student-level models based on school and household features."""
