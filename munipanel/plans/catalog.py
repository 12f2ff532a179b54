"""Definitions of the tables shared by multiple jobs."""

from munipanel.sources.lake import Table

YEAR = "ano"
MUNICIPALITY = "cod_mpio"
PANEL_KEY = (MUNICIPALITY, YEAR)

SILVER_EXAMS = Table("silver", "exams", partition_by=(YEAR,))
SILVER_ACCESSES = Table("silver", "accesses", partition_by=(YEAR,))
SILVER_SURVEY = Table("silver", "survey", key=(MUNICIPALITY,))
SILVER_EDUCATION = Table("silver", "education", partition_by=(YEAR,))
SILVER_TABLES = (SILVER_EXAMS, SILVER_ACCESSES, SILVER_SURVEY, SILVER_EDUCATION)
GOLD_PANEL = Table("gold", "panel", partition_by=(YEAR,), key=PANEL_KEY)
