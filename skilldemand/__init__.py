"""Skill-demand analytics on Spark.

Reads raw job postings (JSON lines or whole uploaded files) and a weighted skill
taxonomy, normalises postings into stored tables, rolls skill mentions up the
taxonomy graph and answers ranking, lookup, coverage and report questions.
Every operator is a function from DataFrames to DataFrames.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
