"""Spark jobs that clean and report on quarterly labor condition application filings."""
