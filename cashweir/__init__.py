"""Retail-banking data quality, cash-flow and credit-risk analytics on Spark."""
