"""Training-data operators: classify, deduplicate, extract, filter, tokenise, search and pack text.

Every operator takes a DataFrame plus the names of the columns it reads, and returns a
DataFrame with its own columns. ``queries`` applies each one to the tables under a root folder.
"""
