"""The eight business questions on connectivity, poverty and school results."""
