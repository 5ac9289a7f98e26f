"""Operators that prepare a text corpus for LLM training. See this package's ``README.md``."""
