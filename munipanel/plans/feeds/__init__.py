"""Flatten and summarise landed JSON API responses."""
