"""Analytical reports over the warehouse.

Trip reports use the wide table's column names. They run directly on the stored wide table, or on cleaned
trips in any layout once ``kerbside.operators.enrichment`` has added the required columns.
"""
