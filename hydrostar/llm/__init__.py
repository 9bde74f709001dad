"""Text corpus preparation for language-model training. Nothing else in the library imports this.

Each module implements one DataFrame operator, and ``queries`` applies them to a folder of tables.
"""
