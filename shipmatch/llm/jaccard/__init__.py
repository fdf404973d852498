"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

A *token* is the 64-bit hash of a shingle. ``sets`` builds the token sets and prunes those that cannot have a match.
``groups`` partitions similar sets into groups and stores their token unions. ``matrix`` finds candidate groups,
``opening`` verifies their members against the queries that pass the similarity bound, and ``join`` runs the pipeline.
"""
