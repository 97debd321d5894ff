"""Analyses of cleaned events: traffic, sessions, users, products and carts."""
