"""Panel operators: plain functions from DataFrame to DataFrame.

Every operator takes an optional ``by`` list of market key columns; without it
the whole panel is one market.
"""
