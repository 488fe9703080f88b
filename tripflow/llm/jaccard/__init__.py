"""Exact n-gram Jaccard similarity join. The entry points are ``cluster_near_duplicates`` and ``find_similar_pairs``."""
