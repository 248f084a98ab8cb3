"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` holds the
thin queries that apply them to the tables of a folder.
"""
