"""Nearest-neighbour joins over points and over sets, and the recommenders built on them."""
