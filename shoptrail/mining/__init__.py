"""Graph and frequent pattern mining: linked users, browsing paths, itemsets and sequences."""
