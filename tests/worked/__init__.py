"""Small synthetic datasets with hand-computed expected query results.

Each module's ``EXPECTED`` maps a query name to a filter condition, the columns to compare and the expected rows.
"""
