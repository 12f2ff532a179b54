"""The municipality-year panel and the tables derived from it."""
