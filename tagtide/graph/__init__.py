"""Algorithms for the hashtag co-occurrence graph and the bipartite account-hashtag graph."""
